import random
from collections import Counter

import numpy as np
import pytest

from firstrung.llm import substring_dedup
from firstrung.llm.substring_dedup import (
    remove_duplicate_substrings,
    rolling_hashes,
    apply_substring_dedup,
)
from tests.llm.corpus import edge_case_rows, documents, generate_prose, split_words


def brute_force_dedup(rows, window):
    """Return the words retained after deduplication for each distinct (doc_id, text) pair."""
    seen, retained = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id, text] = tuple(
            word for index, word in enumerate(words) if index not in removed
        )
    return retained


def assert_equals_brute_force(spark, rows, window):
    retained = brute_force_dedup(rows, window)
    expected = [(row[0], len(split_words(row[1])), retained[row[:2]]) for row in rows]
    result = remove_duplicate_substrings(documents(spark, rows), window).collect()
    assert Counter(
        (row.doc_id, row.n_words, tuple(split_words(row.text))) for row in result
    ) == Counter(expected)
    for row in result:
        bounds = [bound for interval in row.removed for bound in interval]
        assert bounds == sorted(set(bounds)) and row.n_removed == row.n_words - len(
            split_words(row.text)
        )


def test_rolling_hashes_match_direct_computation():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 50)
    expected = [
        sum(int(value) * 77 ** (4 - j) for j, value in enumerate(values[i : i + 5]))
        for i in range(46)
    ]
    assert rolling_hashes(values, 5, 77).view(np.uint64).tolist() == [
        value % 2**64 for value in expected
    ]
    assert all(len(rolling_hashes(values[:length], 5, 77)) == 0 for length in range(5))


@pytest.mark.parametrize("window", [1, 6])
def test_removes_frequent_duplicates_across_blocks(
    spark, like_a_cluster, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_BLOCK_WORDS", 200)
    rng = random.Random(window)
    rows = [
        (i - 50, " ".join(rng.choices("abcA", k=rng.randrange(60))), "en")
        for i in range(120)
    ]
    rng.shuffle(rows)
    assert_equals_brute_force(spark, rows, window)


def test_handles_shared_passages_exact_duplicates_and_edge_cases(spark):
    passage = generate_prose(7777, 55)
    rows = [
        (
            seed,
            f"{generate_prose(seed, 30)} {passage}\n{generate_prose(seed + 500, 30)}",
            "en",
        )
        for seed in range(40)
    ]
    rows += [(100 + i, generate_prose(4242, 90), "en") for i in range(40)]
    rows += [(200, "la " * 100, "en"), (None, f"{passage} again", "en")]
    assert_equals_brute_force(spark, [*rows, *edge_case_rows()], 20)


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, " a b c ", "en"),
        (2, "x\n\ny a\tb c z  w\n", "fr"),
        (3, "a b c", "en"),
        (4, None, None),
        (5, "", "en"),
    ]
    docs = documents(spark, rows)
    result = apply_substring_dedup(docs, window=3)
    assert result.columns == docs.columns
    assert sorted(row[:3] for row in result.collect()) == [
        rows[0],
        (2, "x\n\ny z  w\n", "fr"),
        rows[3],
        rows[4],
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
