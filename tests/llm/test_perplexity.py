import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from firstrung.llm import blocks, kneser_ney
from firstrung.llm.parcels import pack
from firstrung.llm.perplexity_filter import (
    PerplexityRules,
    evaluate_perplexity,
    filter_by_perplexity,
)
from firstrung.llm.word_blocks import END, START, WordBlock
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    generate_prose,
    split_words,
)

UNSEEN_WORDS = 10**7


class ReferenceModel:
    """Dictionary-based Kneser-Ney model. Boundary markers contain a space so they cannot collide with words."""

    def __init__(self, texts, order):
        self.order = order
        self.words = {word for text in texts for word in [*split_words(text), " end"]}
        self.after = defaultdict(dict)
        self.discounts = {}
        self.sizes = []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            self.sizes.insert(0, len(counts))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[size] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[size] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[size]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*[" start"] * (self.order - 1), *split_words(text), " end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + UNSEEN_WORDS)
        backoff_prob = self.probability(ngram[1:])
        successors = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not successors:
            return backoff_prob
        count = successors.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in successors.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            successors.values()
        )

    def perplexity(self, text):
        probabilities = [self.probability(ngram) for ngram in self.ngrams(text)]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_scores_match_reference_model(spark, configure, monkeypatch, order):
    # Small block and shard sizes force multiple waves and multiple replicas of each shard.
    configure({"spark.sql.shuffle.partitions": 3})
    monkeypatch.setattr(blocks, "TEXT_BLOCK", 20_000)
    monkeypatch.setattr(kneser_ney, "_SHARD_TOKENS", 1500)
    monkeypatch.setattr(kneser_ney, "_WAVE_BYTES", 50_000)
    texts = [
        *(generate_prose(seed, 120) for seed in range(200)),
        None,
        "",
        " x ",
        "never seen words\n",
    ]
    train_texts = [*texts[:30], texts[0], "", None]
    reference = ReferenceModel(train_texts, order)
    for ngram in reference.ngrams(texts[40])[:4]:
        vocab_mass = sum(
            reference.probability((*ngram[:-1], word)) for word in reference.words
        )
        assert vocab_mass + UNSEEN_WORDS * reference.probability(
            (*ngram[:-1], " unseen")
        ) == pytest.approx(1)
    model = kneser_ney.train(
        documents(spark, [(0, text, "en") for text in train_texts]), order
    )
    assert model.sizes == reference.sizes
    docs = documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    scored = sorted(
        kneser_ney.compute_perplexities(docs, model, ["doc_id"], waves=2).collect()
    )
    assert [row.n_tokens for row in scored] == [
        len(split_words(text)) + 1 for text in texts
    ]
    assert [row.perplexity for row in scored] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-9
    )


def test_large_vocabulary_has_no_word_collisions(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 30_000))
        for start in range(0, 150_000, 30_000)
    ]
    train_texts = [*texts[:4], *EDGE_CASE_TEXTS]
    eval_texts = [*texts, *EDGE_CASE_TEXTS]
    model = kneser_ney.train(
        documents(spark, [(0, text, "en") for text in train_texts]), order=1
    )
    assert model.sizes == [
        len({word for text in train_texts for word in split_words(text)}) + 1
    ]
    docs = documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(eval_texts)]
    )
    scores = [
        row.perplexity
        for row in sorted(
            kneser_ney.compute_perplexities(docs, model, ["doc_id"]).collect()
        )
    ]
    assert scores[:4] == pytest.approx([scores[0]] * 4) and scores.pop(4) > 50 * max(
        scores
    )


def test_distinguishes_ngrams_whose_hashes_differ_only_in_low_bits():
    tokens = [4, 0, 1, 0, 2, 0, 1, 0, 0, 2, 3]
    block = WordBlock(
        0, pack(np.array([[16, 17, 18, END, START]])), pack(np.array([tokens]))
    )
    pairs = list(zip([4, *tokens], tokens))
    ngrams = block.ngrams(2)
    assert [pairs[end] for end in ngrams.ends[ngrams.places]] == pairs


def make_bilingual_documents():
    alphabets = {"en": "aeinorst", None: "klmpuy"}
    return [
        (seed, generate_prose(seed, 200, alphabets[lang]), lang)
        for seed, lang in enumerate([None, "en", "en", "en"] * 40)
    ]


def test_drops_corrupted_text_and_keeps_unseen_clean_text(spark):
    clean = make_bilingual_documents()
    # Deliberately corrupted for this test.
    junk = [
        (500 + seed, generate_prose(seed, 100).replace(" ", "%% "), lang)
        for seed, lang in enumerate(["en", "en", None])
    ]
    docs = documents(spark, [*clean, *junk, clean[-1]])
    filtered_df = filter_by_perplexity(docs, documents(spark, clean[:130]))
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(160), 159]


@pytest.mark.parametrize(
    "group",
    ["junk copies", "junk near copies", "trusted near copies", "trusted excerpts"],
)
def test_large_duplicate_group_does_not_affect_filtering_of_other_documents(
    spark, group
):
    clean = make_bilingual_documents()
    # The junk documents and all groups are synthetic. The added group is about a third of the rows.
    junk = [
        (500 + seed, generate_prose(seed, 100).replace(" ", "%% "), lang)
        for seed, lang in enumerate(["en", "en", None])
    ]
    trusted_words = [split_words(text) for _, text, lang in clean[:130] if lang is None]
    make_group_text = {
        "junk copies": lambda n: junk[2][1],
        "junk near copies": lambda n: " ".join(
            f"x{n}" if i == n else w for i, w in enumerate(split_words(junk[2][1]))
        ),
        "trusted near copies": lambda n: f"{clean[0][1]} x{n}",
        "trusted excerpts": lambda n: " ".join(
            trusted_words[n // 3][n % 3 * 66 :][:66]
        ),
    }[group]
    docs = documents(
        spark,
        [*clean, *junk, *((1000 + n, make_group_text(n), None) for n in range(82))],
    )
    results = evaluate_perplexity(docs, documents(spark, clean[:130])).collect()
    assert sorted(row.doc_id for row in results if row.kept and row.doc_id < 1000) == [
        *range(160)
    ]
    assert [row.kept for row in results if row.doc_id >= 1000] == [
        group.startswith("trusted")
    ] * 82


def test_unseen_texts_set_threshold_despite_high_ngram_overlap(spark):
    # The junk document is deliberately corrupted for this test.
    clean = make_bilingual_documents()
    junk = (500, generate_prose(0, 100).replace(" ", "%% "), "en")
    docs = documents(spark, [*clean, junk])
    trusted = documents(spark, clean[:130])
    results = evaluate_perplexity(docs, trusted, PerplexityRules(order=1)).collect()
    assert [row.doc_id for row in results if not row.kept] == [500]


def test_threshold_without_margin_is_per_language_quantile(spark, like_a_cluster):
    rows = make_bilingual_documents()
    rules = PerplexityRules(order=2, quantile=0.5, margin=1)
    results = evaluate_perplexity(
        documents(spark, rows), documents(spark, rows[:80]), rules
    ).collect()
    assert len({row.threshold for row in results}) == 2
    kept_counts = Counter(row.lang for row in results if row.kept and row.doc_id >= 80)
    assert kept_counts["en"] in (30, 31) and kept_counts[None] in (10, 11)


def test_handles_edge_case_rows_with_empty_trusted_corpus(spark):
    rows = edge_case_rows()
    results = evaluate_perplexity(
        documents(spark, rows), documents(spark, [])
    ).collect()
    expected = [
        (doc_id, lang, len(split_words(text)) + 1) for doc_id, text, lang in rows
    ]
    assert Counter(row[:3] for row in results) == Counter(expected)
    assert all(
        row.kept and row.perplexity == pytest.approx(UNSEEN_WORDS) for row in results
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_perplexity(
            documents(spark, []), documents(spark, [(1, "a a b", "en")])
        ).count()
        == 0
    )
