import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm.blocks import byte_view
from firstrung.llm.bpe import (
    ByteVocabulary,
    StreamDecoder,
    StreamEncoder,
    decode_token_ids,
    encode_texts,
    encode_text,
)
from firstrung.llm.merges import CHAR_TO_BYTE, BpeMerger, read_tokenizer
from firstrung.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from firstrung.llm.token_counts import (
    count_tokens_per_text,
    count_tokens,
    single_token_strings,
)
from firstrung.llm.word_bpe import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    library,
    reference_token_ids,
)
from tests.support import enumerate_strings, evaluate, tuples

FRAGMENTS = [
    *"' \n\tstrevlmdAé1٣!<|\u00a0\u3000\u0301\u0338İΣ漢🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)

# Synthetic texts with unbroken character runs far longer than any token.
LONG_TEXTS = [
    "a" * 70_001,
    " " * 3000 + "x",
    "=-" * 900,
    "".join(random.Random(0).choices("etaoinshr", k=140_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def whole(vocabulary):
    return single_token_strings(vocabulary)


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(read_tokenizer(WORD_TOKENIZER))


def make_bpe_model(*merges: str) -> dict:
    tokens = [*CHAR_TO_BYTE, *dict.fromkeys(merge.replace(" ", "") for merge in merges)]
    return {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": list(merges),
    }


def assert_matches_reference_tokenizer(
    texts, vocabulary, single_tokens, word_encoder, chunk_bytes
):
    column = pa.array(texts, pa.string())
    expected = [reference_token_ids(BYTE_TOKENIZER, text) for text in texts]
    assert encode_texts(column, vocabulary, chunk_bytes).to_pylist() == expected
    assert count_tokens_per_text(column, vocabulary, single_tokens).tolist() == list(
        map(len, expected)
    )
    assert word_encoder.encode(column).to_pylist() == [
        reference_token_ids(WORD_TOKENIZER, text) for text in texts
    ]


@settings(max_examples=150)
@given(texts=TEXT_LISTS, chunk_bytes=st.integers(5, 200))
def test_matches_reference_for_any_text_and_chunk_size(
    vocabulary, whole, word_encoder, texts, chunk_bytes
):
    assert_matches_reference_tokenizer(
        texts, vocabulary, whole, word_encoder, chunk_bytes
    )


def test_matches_reference_for_short_texts_and_long_words(
    vocabulary, whole, word_encoder
):
    texts = [
        *enumerate_strings("'sl1 \n!", 5),
        *filter(None, EDGE_CASE_TEXTS),
        *LONG_TEXTS,
    ]
    assert_matches_reference_tokenizer(texts, vocabulary, whole, word_encoder, 9973)


def test_matches_reference_across_unicode_ranges(vocabulary, whole, word_encoder):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 41),
        *range(0xE000, 0x34000, 13),
    ]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    assert_matches_reference_tokenizer(texts, vocabulary, whole, word_encoder, 1 << 20)


def test_encoder_buffer_is_bounded_for_long_words(vocabulary):
    encoder, emitted = StreamEncoder(vocabulary), []
    for chunk in vocabulary.splitter.chunks(
        *byte_view(pa.array([LONG_TEXTS[-1][:20_000]])), size=100
    ):
        emitted += encoder.feed(*chunk).tolist()
        assert len(encoder.pending) < vocabulary.lookahead + vocabulary.sizes.max()
    assert emitted + encoder.finish().tolist() == reference_token_ids(
        BYTE_TOKENIZER, LONG_TEXTS[-1][:20_000]
    )


def test_lookahead_covers_chained_merges():
    merger = BpeMerger(make_bpe_model("e f", "d e", "c d", "b c", "a b"))
    shorter, longer = merger.encode(pa.array(["abcde", "abcdef"])).to_pylist()
    assert shorter[0] != longer[0] and merger.lookahead == 5


@pytest.mark.parametrize("seed", range(25))
def test_text_beyond_lookahead_does_not_change_tokens(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    rules = []
    while len(rules) < 7:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 4:
            tokens.append(left + right)
            rules.append(f"{left} {right}")
    model = make_bpe_model(*rules)
    texts = enumerate_strings("abc", 8)[1:]
    merger = BpeMerger(model)
    sizes = np.array(list(map(len, model["vocab"])))
    encoded = dict(zip(texts, merger.encode(pa.array(texts)).to_pylist()))
    for text in texts[3:]:
        prefix_ids = encoded[text[:-1]]
        num_stable = np.count_nonzero(
            sizes[prefix_ids].cumsum() <= len(text) - 1 - merger.lookahead
        )
        assert encoded[text][:num_stable] == prefix_ids[:num_stable]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="lookahead"):
        BpeMerger(make_bpe_model("ab c", "a b"))
    with pytest.raises(ValueError):
        ByteVocabulary(read_tokenizer(WORD_TOKENIZER))
    with pytest.raises(ValueError):
        WordEncoder(read_tokenizer(BYTE_TOKENIZER))


def test_fast_path_excludes_vocabulary_entries_that_encode_to_multiple_tokens():
    small_vocab = ByteVocabulary(
        read_tokenizer(BYTE_TOKENIZER) | {"model": make_bpe_model("b c", "a b", "ab c")}
    )
    single_tokens = single_token_strings(small_vocab)
    assert (
        b"ab" in single_tokens.to_pylist() and b"abc" not in single_tokens.to_pylist()
    )
    assert count_tokens_per_text(
        pa.array(["abc", "ab"]), small_vocab, single_tokens
    ).tolist() == [2, 1]


@settings(max_examples=200)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_stream_decoder_matches_reference_including_invalid_utf8(vocabulary, ids):
    decoder = StreamDecoder(vocabulary.spellings)
    text = ""
    for token_id in ids:
        text += decoder.feed(pa.array([token_id]))
        assert len(decoder.pending) < 4
    assert text + decoder.finish() == library(BYTE_TOKENIZER).decode(
        ids, skip_special_tokens=False
    )


def test_round_trip_and_token_counts_for_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    encoded_df = docs.select("text", encode_text("text", BYTE_TOKENIZER).alias("ids"))
    results = encoded_df.select("*", decode_token_ids("ids", BYTE_TOKENIZER)).collect()
    assert len(results) == len(rows)
    assert all(
        ids == reference_token_ids(BYTE_TOKENIZER, text) and decoded == (text or "")
        for text, ids, decoded in results
    )
    expected = [
        (
            key,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for key, text, _ in rows
    ]
    assert Counter(tuples(count_tokens(docs, BYTE_TOKENIZER))) == Counter(expected)


def test_decoding_skips_null_and_unknown_ids(spark):
    id_lists = [None, [], [None, -1, 64, 10**6]]
    assert evaluate(
        spark, lambda ids: decode_token_ids(ids, BYTE_TOKENIZER), id_lists, "array<int>"
    ) == ["", "", "a"]


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert count_tokens(invalid_df, BYTE_TOKENIZER).first().n_tokens == len(
        reference_token_ids(BYTE_TOKENIZER, "a\ufffd")
    )
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, BYTE_TOKENIZER).count() == 0
    assert (
        empty_df.select(
            decode_token_ids(encode_text("text", BYTE_TOKENIZER), BYTE_TOKENIZER)
        ).collect()
        == []
    )
