import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.corpus import edge_case_rows, documents, generate_prose
from tests.support import tuples


class InMemorySizeIndex:
    def __init__(self, sizes):
        self.starts = [0, *accumulate(sizes)]
        self.total = sum(sizes)
        self.largest = max(sizes)

    def last_within(self, start, capacity):
        return self.starts[bisect_right(self.starts, start + capacity) - 1]


def optimal_max_shard_size(sizes, num_shards):
    starts = [0, *accumulate(sizes)]
    candidates = combinations_with_replacement(starts, num_shards - 1)
    return min(
        max(end - start for start, end in pairwise([0, *bounds, starts[-1]]))
        for bounds in candidates
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 5))
def test_boundaries_minimize_max_shard_size(sizes, shards):
    bounds = find_minimax_boundaries(InMemorySizeIndex(sizes), shards)
    assert len(bounds) <= shards and set(bounds) <= set(InMemorySizeIndex(sizes).starts)
    assert max(
        end - start for start, end in pairwise([*bounds, sum(sizes)])
    ) == optimal_max_shard_size(sizes, shards)


def test_distributed_search_is_optimal_regardless_of_page_size(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [(doc_id, "x" * (7 * rng.randrange(25)), "en") for doc_id in range(90)]
    results = [
        tuples(assign_shards(documents(spark, rows), 4, page_bytes))
        for page_bytes in (100, 1 << 20)
    ]
    assert results[0] == results[1]
    sorted_rows = sorted(results[0], key=lambda row: row[3:])
    group_sizes = [
        size * len(list(group))
        for size, group in groupby(row[1] for row in sorted_rows)
    ]
    loads = [
        sum(row[1] for row in sorted_rows if row[3] == shard) for shard in range(4)
    ]
    assert len(group_sizes) == len({text for _, text, _ in rows}) and max(
        loads
    ) == optimal_max_shard_size(group_sizes, 4)


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark, like_a_cluster):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id % 3 else 0, 20), "en")
        for doc_id in range(900)
    ]
    loads = Counter()
    for row in assign_shards(documents(spark, rows), 8).collect():
        assert (row.shard == 0) == (row.doc_id % 3 == 0)
        loads[row.shard] += row.size
    other_loads = [loads[shard] for shard in range(1, 8)]
    assert max(other_loads) < 1.05 * min(other_loads)


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = edge_case_rows()
    assignments = assign_shards(documents(spark, rows), 16).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert Counter(row[:3] for row in assignments) == Counter(expected)
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in encoded}
    )


def test_writes_output_partitioned_by_shard(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 10), "en") for doc_id in range(40)]
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert tuples(written_df.select("doc.*")) == tuples(docs)
    assignments_df = assign_shards(docs, 3).select("doc_id", "shard", "slot")
    assert tuples(written_df.select("doc.doc_id", "shard", "slot")) == tuples(
        assignments_df
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
