"""Split a corpus into shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split. Groups are sorted by digest, which
gives a deterministic pseudorandom order, and partitioned into contiguous shards: a binary search
finds the smallest capacity for which a greedy pass succeeds.

Spark computes and stores the groups' byte offsets. A greedy pass needs just one lookup per shard, for
the start of the group containing a given byte, so the search fetches only offsets near its boundaries.
"""

from bisect import bisect_right
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    get,
    lit,
    nullif,
    octet_length,
    sha2,
    unhex,
    when,
)

from firstrung.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    key_columns,
    key_to_doc_id,
    sanitize_text,
)
from firstrung.llm.scratch import temporary_tables
from firstrung.operators.ordering import PLACE, SLICE, sliced, partition_offset


def assign_shards(
    docs: DataFrame, shards: int = 16, page_bytes: int = 1 << 18
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32`` and zero-based ``shard`` and ``slot``.

    A row's size is its text length in UTF-8 bytes plus one; null text is treated as empty. Within a group,
    slots are ordered by ``doc_id``, nulls last, and duplicate rows each get a slot. With fewer groups than
    shards, the trailing shards are empty. Other columns are ignored. Empty input gives an empty result.

    ``page_bytes`` is the size of the corpus byte range looked up at once around a candidate boundary.
    It does not affect the result.
    """
    assignments = _assign_shards_and_slots(docs, shards, page_bytes)
    return assignments.select(
        key_to_doc_id().alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, page_bytes: int = 1 << 18
) -> None:
    """Write one Parquet partition ``shard=<n>`` per shard, with each row's ``slot`` and its columns as ``doc``.

    A shard may span multiple files; slots ascend when these are read in file name order. Rows with
    the same ``doc_id`` and text all get the lowest of their slots.
    """
    assignments = (
        _assign_shards_and_slots(docs, shards, page_bytes)
        .groupBy(*DOCUMENT_KEY, "shard")
        .agg(F.min("slot").alias("slot"))
    )
    rows = join_document_results(docs, assignments, "inner").select(
        "shard", "slot", "doc"
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


class GroupBoundaryIndex:
    """Looks up group boundaries in a table of ``start`` and ``end`` byte offsets, caching pages on demand."""

    def __init__(self, groups: DataFrame, page_bytes: int):
        self._groups = groups
        self._page_bytes = page_bytes
        self._pages: dict[int, list[int]] = {}
        total_bytes, max_group_bytes = groups.agg(
            F.max("end"), F.max(col("end") - col("start"))
        ).first()
        self.total = total_bytes or 0
        self.largest = max_group_bytes or 0

    def last_within(self, start: int, capacity: int) -> int:
        """Return the last boundary that is at most ``capacity`` bytes after ``start``."""
        limit = start + capacity
        if limit >= self.total:
            return self.total
        if limit // self._page_bytes not in self._pages:
            # The greedy pass advances by nearly the capacity at each step, so prefetch those pages too.
            self._fetch(
                {
                    offset // self._page_bytes
                    for offset in range(limit, self.total, capacity)
                }
            )
        starts = self._pages[limit // self._page_bytes]
        return starts[bisect_right(starts, limit) - 1]

    def _fetch(self, pages: set[int]) -> None:
        missing_pages = ", ".join(f"{page}L" for page in pages - self._pages.keys())
        first_page = f"start div {self._page_bytes}"
        last_page = f"(`end` - 1) div {self._page_bytes}"
        candidates = self._groups.filter(
            f"{first_page} IN ({missing_pages}) OR {first_page} < {last_page}"
        )
        overlapping_pages = expr(
            f"filter(array({missing_pages}), page -> page BETWEEN {first_page} AND {last_page})"
        )
        for page, start in sorted(
            candidates.select(explode(overlapping_pages), "start").collect()
        ):
            self._pages.setdefault(page, []).append(start)


def find_minimax_boundaries(group_index: GroupBoundaryIndex, shards: int) -> list[int]:
    """Return the starting byte offset of each shard.

    Splitting greedily at the minimum feasible capacity leaves all spare capacity in the last shards,
    which end up empty if one group is huge. So boundaries are fixed through the first shard that is
    exactly at capacity, and the search is repeated on the remainder, whose capacity cannot be higher.
    """
    boundaries = [0]
    while boundaries[-1] < group_index.total:
        remaining_shards = shards - len(boundaries) + 1
        capacity = _find_min_capacity(group_index, boundaries[-1], remaining_shards)
        for start, end in pairwise(
            _find_greedy_boundaries(
                group_index, boundaries[-1], remaining_shards, capacity
            )
        ):
            boundaries.append(end)
            if end - start == capacity:
                break
    return boundaries[:-1]


def _find_min_capacity(group_index: GroupBoundaryIndex, start: int, shards: int) -> int:
    """Binary search for the minimum feasible capacity, between the mean shard size and that plus the largest group."""
    low = -((start - group_index.total) // shards)
    high = low + group_index.largest
    while low < high:
        mid = (low + high) // 2
        if (
            _find_greedy_boundaries(group_index, start, shards, mid)[-1]
            == group_index.total
        ):
            high = mid
        else:
            low = mid + 1
    return low


def _find_greedy_boundaries(
    group_index: GroupBoundaryIndex, start: int, shards: int, capacity: int
) -> list[int]:
    boundaries = [start]
    for _ in range(shards):
        boundaries.append(group_index.last_within(boundaries[-1], capacity))
    return boundaries


def _assign_shards_and_slots(
    docs: DataFrame, shards: int, page_bytes: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text = sanitize_text().cast("binary")
    size = octet_length(text).cast("long") + 1
    metadata_cols = [
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    ]
    with temporary_tables(docs.sparkSession) as store_temp:
        rows = store_temp(docs.select(*key_columns(), *metadata_cols))
        # Range partitioning avoids skew by spreading even a single huge group across many tasks.
        slices = sliced(rows, [_oversized_first_sort_key(rows, shards), "digest", "id"])
        numbered = slices.withColumn(
            "number", partition_offset(slices, lit(1)) + col(PLACE)
        )
        end_offset = partition_offset(slices, col("size")) + F.sum("size").over(
            Window.partitionBy(SLICE).orderBy(PLACE)
        )
        offset_aggs = [
            F.min(col("end") - col("size")).alias("start"),
            F.max("end").alias("end"),
        ]
        groups = (
            numbered.withColumn("end", end_offset)
            .groupBy("digest")
            .agg(*offset_aggs, F.min("number").alias("first"))
        )
        groups = store_temp(groups.drop("digest"))
        boundaries = find_minimax_boundaries(
            GroupBoundaryIndex(groups, page_bytes), shards
        )
        start_rows = sorted(
            row.first for row in groups.filter(col("start").isin(boundaries)).collect()
        ) or [0]
    start_rows_col = expr(
        f"array({', '.join(f'{row_number}L' for row_number in start_rows)})"
    )
    sharded = numbered.withColumn(
        "shard", _find_floor_index(start_rows_col, len(start_rows), col("number"))
    )
    return sharded.withColumn("slot", col("number") - start_rows_col[col("shard")])


def _oversized_first_sort_key(rows: DataFrame, shards: int) -> Column:
    """Build a sort key that puts groups above the mean shard size first, to avoid undersized shards before them."""
    group_sizes = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    remaining_bytes = rows.agg(F.sum("size")).first()[0]
    sort_key = lit(shards)
    oversized = []
    for digest, size in group_sizes.orderBy(desc("size"), "digest").take(shards):
        if size * (shards - len(oversized)) <= remaining_bytes:
            break
        oversized.append(lit(digest))
        remaining_bytes -= size
    if oversized:
        sort_key = coalesce(
            nullif(array_position(array(*oversized), col("digest")), lit(0)), sort_key
        )
    return sort_key.cast("long")


def _find_floor_index(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element that does not exceed ``value``."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(sorted_array, i + step) <= value, i + step).otherwise(
            i
        ),
    )
