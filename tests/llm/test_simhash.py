import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from firstrung.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import edge_case_rows, documents, generate_prose
from tests.support import make_df, tuples


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark):
    base_text = generate_prose(1, 3000)
    rows = [(i, f"{base_text} {generate_prose(i, i)}", "en") for i in range(60)]
    rows += [(100 + i, generate_prose(i % 7, 30), "en") for i in range(15)]
    rows += [(150 + i, generate_prose(i % 7, 30).upper(), "en") for i in range(15)]
    rows += [
        (200, "ÉÉ two", "fr"),
        (201, "éé TWO", "fr"),
        (None, base_text, "en"),
        *edge_case_rows(),
    ]
    hashes = {row[:2]: fingerprint(row[1]) for row in rows}
    groups = connected_components(
        hashes.values(), brute_force_close_pairs(set(hashes.values()), 2)
    )

    def min_doc_id(value):
        return min(
            (
                key
                for (key, _), fp in hashes.items()
                if fp in groups[value] and key is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, value, min_doc_id(value)) for (doc_id, _), value in hashes.items()
    ]
    assert max(map(len, groups.values())) > 5
    assert Counter(tuples(near_duplicate_groups(documents(spark, rows)))) == Counter(
        expected
    )


def test_finds_all_one_and_two_bit_differences(spark):
    rng = random.Random(0)
    masks = [1 << i | 1 << j for i in range(64) for j in range(i, 64)]
    pairs = {
        frozenset(map(signed, (value, value ^ mask)))
        for mask in masks
        for value in [rng.getrandbits(64)]
    }
    fingerprints_df = make_df(
        spark, [(value,) for pair in pairs for value in pair], "fingerprint long"
    )
    assert set(map(frozenset, find_hamming_edges(fingerprints_df).collect())) == pairs


@pytest.mark.parametrize(("distance", "max_bucket"), [(0, 8), (1, 8), (2, 30), (3, 90)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    values = {
        signed(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
        for _ in range(500)
    }
    edges = find_hamming_edges(
        make_df(spark, [(value,) for value in values], "fingerprint long"),
        distance,
        max_bucket,
    )
    assert connected_components(values, edges.collect()) == connected_components(
        values, brute_force_close_pairs(values, distance)
    )


def test_skips_pairs_exceeding_chain_threshold_for_current_start():
    ring_masks = np.array([[0xF, 0xF0, 0xF00, 0xF000, 0xF0000]])
    results = [
        find_close_pairs(np.array([0, fp]), np.array([0, 2]), ring_masks, 2)
        for fp in (0x300, 0x1100, 0x10100)
    ]
    assert [pairs.size > 0 for pairs in results] == [False, False, True]


def test_keeps_one_document_per_group(spark):
    rows = [
        (3, "A b c d", "en"),
        (2, "a b  c d", None),
        (None, "a b c d", "en"),
        (5, None, "en"),
        (6, "", "en"),
    ]
    docs = documents(
        spark, [*rows, (7, "other words here", "en"), (7, "other words here", "en")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 5, 7]


def test_deduplication_is_independent_of_row_order(spark, like_a_cluster):
    rows = [
        *((1, "one text in many rows", lang) for lang in ["en", "de", None] * 20),
        *[(None, None, None)] * 2,
    ]
    results = [
        tuples(drop_near_duplicates(documents(spark, ordering)))
        for ordering in (rows, rows[::-1])
    ]
    assert (
        Counter(row[0] for row in results[0]) == {1: 1, None: 1}
        and results[0] == results[1]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
