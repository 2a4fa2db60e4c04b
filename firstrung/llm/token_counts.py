"""Count BPE tokens, skipping merges for pre-tokens known to encode to a single token.

A vocabulary string does not necessarily encode to its own token, because the merge order may split
it differently. Every vocabulary string is therefore encoded once, before any text is read.
Pre-tokens that match a verified single-token string count as 1, and only the rest are BPE-encoded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firstrung.llm.blocks import (
    strings_from_buffers,
    byte_view,
    lengths_to_offsets,
    text_blocks,
)
from firstrung.llm.bpe import ByteVocabulary
from firstrung.llm.documents import sanitize_text
from firstrung.llm.merges import read_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, matching the tokenizers library.

    No special tokens are added, and one that appears in the text counts as 1. Null and empty texts
    count as 0. Rows are processed independently without a shuffle, including duplicate rows and
    null ids. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = ByteVocabulary(read_tokenizer(tokenizer_file))
    single_tokens = single_token_strings(vocabulary)

    def count_batch_tokens(batches):
        for batch in batches:
            for row_slice in text_blocks(batch["text"]):
                texts = batch["text"][row_slice]
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                n_tokens = count_tokens_per_text(texts, vocabulary, single_tokens)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_bytes": n_bytes,
                        "n_tokens": n_tokens,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def single_token_strings(vocabulary: ByteVocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token."""
    strings = vocabulary.spellings.filter(vocabulary.sizes > 0)
    return strings.filter(pc.equal(pc.list_value_length(vocabulary.encode(strings)), 1))


def count_tokens_per_text(
    texts: pa.Array, vocabulary: ByteVocabulary, single_tokens: pa.Array
) -> np.ndarray:
    """Count the tokens in each text, given the result of :func:`single_token_strings`."""
    data, offsets = byte_view(texts)
    start_masks = [starts for _, starts in vocabulary.splitter.chunks(data, offsets)]
    boundaries = np.flatnonzero(np.concatenate([*start_masks, [True]]))
    pretokens = strings_from_buffers(data, boundaries).dictionary_encode()
    needs_bpe = ~pc.is_in(pretokens.dictionary, single_tokens).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(needs_bpe), np.int64)
    counts[needs_bpe] = pc.list_value_length(
        vocabulary.merges.encode(pretokens.dictionary.filter(needs_bpe))
    ).to_numpy()
    return np.diff(
        lengths_to_offsets(counts[pretokens.indices.to_numpy()])[
            np.searchsorted(boundaries, offsets)
        ]
    )
