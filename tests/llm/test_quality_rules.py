import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from firstrung.llm.quality_rules import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import edge_case_rows, documents, generate_prose, split_words
from tests.support import enumerate_strings, get_physical_plan, tuples


def reference_quality_stats(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeat_indices),
        len(words) < 50 or 2 * len(repeat_indices) > len(words),
    )


def test_statistics_match_reference(spark):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        *(" ".join(text) for text in enumerate_strings("ab", 7)),
        half_repeated,
        f"x {half_repeated}",
    ]
    rows = [
        *((doc_id, text, "en") for doc_id, text in enumerate(texts)),
        *edge_case_rows(),
    ]
    result_df = evaluate_quality(documents(spark, rows), [0.0] * 8).drop("log_ratio")
    expected = [
        (doc_id, *reference_quality_stats(text), not reference_quality_stats(text)[-1])
        for doc_id, text, _ in rows
    ]
    assert Counter(tuples(result_df)) == Counter(expected)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(map(str, range(300_000)))
    assert (
        evaluate_quality(documents(spark, [(1, text, "en")]), [0.0])
        .first()
        .n_repeat_words
        == 0
    )


def test_scores_are_mean_log_ratios_of_target_and_raw_multinomials(spark):
    def hash_features(text):
        unigrams = [
            zlib.crc32(token.encode()) % 64
            for token in re.findall(r"\w+|[^\w\s]+", text)
        ]
        return unigrams + [
            (previous * 2_654_435_761 + bucket) % 64
            for previous, bucket in pairwise([1, *unigrams])
        ]

    rows = [
        (seed, generate_prose(seed, 40, "abc" if seed < 6 else "xyz"), "en")
        for seed in range(10)
    ]
    raw, trusted = (
        Counter(bucket for _, text, _ in corpus for bucket in hash_features(text))
        for corpus in (rows, rows[:4])
    )
    raw_probs = [(raw[bucket] + 1) / (raw.total() + 64) for bucket in range(64)]
    target_probs = [
        (trusted[bucket] + 128 * raw_probs[bucket]) / (trusted.total() + 128)
        for bucket in range(64)
    ]
    log_ratios = fit_log_ratios(
        documents(spark, rows), documents(spark, rows[:4]), buckets=64, prior=2
    )
    for row in evaluate_quality(documents(spark, rows), log_ratios).collect():
        terms = [
            math.log(target_probs[bucket] / raw_probs[bucket])
            for bucket in hash_features(rows[row.doc_id][1])
        ]
        assert row.log_ratio == pytest.approx(sum(terms) / len(terms), abs=1e-6)


def test_drops_corrupted_text_and_keeps_unseen_clean_text(spark):
    clean = [(seed, generate_prose(seed, 2000), "en") for seed in range(60)]
    # Deliberately corrupted for this test.
    junk = [
        (seed, generate_prose(seed, 2000).replace(" ", "$$$ "), "en")
        for seed in range(60, 66)
    ]
    docs = documents(
        spark,
        [
            *clean,
            *junk,
            clean[0],
            (None, generate_prose(99, 200), None),
            (70, None, None),
        ],
    )
    filtered_df = filter_by_quality(docs, documents(spark, clean[:40]))
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(60), 0, None]
    )


def test_score_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, generate_prose(1, 80), "en")])
    kept_flags = [
        evaluate_quality(docs, [-0.5], QualityRules(min_log_ratio=limit)).first().kept
        for limit in (-0.5, -0.49)
    ]
    assert kept_flags == [True, False]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert filter_by_quality(empty_df, empty_df).count() == 0
    assert set(
        fit_log_ratios(documents(spark, [(1, "some text", "en")]), empty_df)
    ) == {0.0}


def test_evaluation_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        evaluate_quality(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), [0.0]
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
