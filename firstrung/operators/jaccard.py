"""Approximate nearest-neighbour search over sets by Jaccard similarity.

This applies prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) recursively. Each set's elements
are ordered from rare to common. A similar set lacks only a few of them, so the first element that
the two share lies within a short prefix. Each set is assigned to one bucket per prefix element. An
oversized bucket is split on the next shared element in the same way, as long as each split at least
halves it. Buckets that remain large are compared block by block and never truncated. The search is
deterministic, so recall does not depend on the number of sets.

Every split replicates a set into several buckets. Spark therefore splits a bucket only until it
fits in one task, and the task continues on row indices, which are neither shuffled nor stored.

The task function is nested so that it is serialized by value and executors do not need this
package installed.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from firstrung.operators.joins import lookup_join, split_by_bloom_filter
from firstrung.operators.lineage import passing_stages, stage
from firstrung.operators.ordering import with_row_number

# Approximate number of sets per comparison block.
MAX_BUCKET_SIZE = 512

# A bucket of up to this many sets is processed by a single task.
MAX_TASK_SETS = 131_072


def find_nearest_sets(
    sets: DataFrame,
    threshold: float = 0.6,
    approx_ratio: float = 0.9,
    max_bucket: int = MAX_BUCKET_SIZE,
    max_task_sets: int = MAX_TASK_SETS,
) -> DataFrame:
    """Return a similar set ``other`` and the exact ``similarity`` for each ``id``, or nulls if none is found.

    Every set whose best possible similarity is at least ``threshold`` gets a match with at least
    ``approx_ratio`` times that similarity. ``sets`` has two columns: a unique string id and a
    non-empty, sorted array of distinct elements. Identical sets are matched exactly by grouping
    and deduplicated before the search.
    """
    sets = sets.toDF("id", "elements")
    groups = stage(
        sets.groupBy("elements").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
    )
    is_unique = col("first") == col("last")
    digest = xxhash64("elements").alias("digest")
    possible_duplicates, _ = split_by_bloom_filter(
        sets.select("*", digest), groups.filter(~is_unique).select(digest)
    )
    exact_matches = lookup_join(
        possible_duplicates, groups.filter(~is_unique), ["elements"]
    ).select(
        "id",
        when(col("id") == col("first"), col("last"))
        .otherwise(col("first"))
        .alias("other"),
        lit(1.0).alias("similarity"),
    )
    distinct = groups.select(
        col("first").alias("id"), is_unique.alias("asking"), "elements"
    )
    with passing_stages(sets.sparkSession) as stage_fn:
        match_dfs = _generate_candidate_matches(
            _encode_by_rarity(distinct, stage_fn),
            threshold,
            approx_ratio,
            max_bucket,
            max_task_sets,
            stage_fn,
        )
        candidates = reduce(DataFrame.union, match_dfs).select(
            "id", struct("similarity", "other").alias("offer")
        )
        with_queries = candidates.unionByName(
            distinct.filter("asking").drop("elements"), allowMissingColumns=True
        )
        best = with_queries.groupBy("id").agg(
            F.max("offer").alias("best"), F.max("asking").alias("asking")
        )
        return exact_matches.unionByName(
            stage(best.filter("asking").select("id", "best.*"))
        )


def _encode_by_rarity(
    sets: DataFrame, stage_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each element with its global frequency rank, rarest first, so that all sets share one ordering."""
    hashes = transform("elements", lambda element: xxhash64(element))
    exploded = sets.select("id", "asking", explode(hashes).alias("element"))
    ranks = with_row_number(
        exploded.groupBy("element").count(), ["count", "element"], "rank"
    )
    ranked = lookup_join(
        exploded,
        stage_fn(ranks.select("element", col("rank").cast("int"))),
        ["element"],
    )
    return ranked.groupBy("id", "asking").agg(
        sort_array(collect_list("rank")).alias("elements")
    )


def _generate_candidate_matches(
    sets: DataFrame,
    threshold: float,
    approx_ratio: float,
    max_bucket: int,
    max_task_sets: int,
    stage_fn: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield matches from buckets whose members share one element, then two, and so on until none needs splitting.

    For each member, ``place`` is the index of its bucket's last element, and ``skipped`` counts its
    earlier elements that are not part of the bucket key. ``asking`` marks the queries: the sets that
    still need a match.
    """
    size = F.size("elements")
    fits_in_task = col("members") <= max_task_sets
    should_split = (
        ~fits_in_task
        & (col("askers") > max_bucket)
        & (2 * col("members") <= col("before"))
    )
    # A bucket that neither fits in a task nor splits is compared exhaustively, so it uses smaller tiles.
    tile_size = when(fits_in_task, max_task_sets).otherwise(
        math.isqrt(max_task_sets * max_bucket)
    )
    match_tile = _make_tile_matcher(threshold, approx_ratio, max_bucket)
    members = sets.withColumns(
        {"bucket": lit(0), "members": lit(2**62), "place": lit(-1), "skipped": lit(0)}
    )
    while True:
        remaining_skips = floor(size * (1 - threshold) + 1e-9).cast("int") - col(
            "skipped"
        )
        max_step = least(remaining_skips, size - col("place") - 2)
        exploded = members.withColumn(
            "step", explode(when(max_step >= 0, sequence(lit(0), max_step)))
        )
        exploded = exploded.withColumns(
            {"place": expr("place + step + 1"), "skipped": expr("skipped + step")}
        )
        members = stage_fn(
            exploded.withColumn(
                "bucket", xxhash64("bucket", expr("elements[place]"))
            ).drop("step")
        )
        counts = (
            F.max("members").alias("before"),
            count("*").alias("members"),
            count_if("asking").alias("askers"),
        )
        buckets = stage_fn(
            members.groupBy("bucket").agg(*counts).filter("askers > 0 AND members > 1")
        )
        members = members.drop("members")
        yield _best_matches_per_bucket(
            lookup_join(members, buckets.filter(~should_split), ["bucket"]),
            tile_size,
            match_tile,
        )
        if buckets.filter(should_split).isEmpty():
            return
        # Among the sets that share no further elements with a member, the smallest is the most similar.
        members = _with_smallest_set(
            lookup_join(
                members,
                buckets.filter(should_split).select("bucket", "members"),
                ["bucket"],
            ),
            stage_fn,
        )
        pairs = members.filter(col("id") != col("other"))
        yield pairs.select(
            F.stack(lit(2), "id", "other", "other", "id").alias("id", "other"),
            "similarity",
        )
        is_resolved = (col("id") != col("other")) & (
            col("similarity") > approx_ratio * (1 - col("skipped") / size)
        )
        members = members.withColumn("asking", col("asking") & ~is_resolved).drop(
            "other", "similarity"
        )


def _with_smallest_set(
    members: DataFrame, stage_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the smallest set of each member's bucket as ``other``, and its ``similarity``."""
    size = F.size("elements")
    smallest = members.groupBy("bucket").agg(
        F.min(struct(size.alias("size"), "id", "elements")).alias("least")
    )
    overlap = F.size(array_intersect("elements", "least.elements"))
    match_cols = {
        "other": col("least.id"),
        "similarity": overlap / (size + col("least.size") - overlap),
    }
    return (
        lookup_join(members, stage_fn(smallest), ["bucket"])
        .withColumns(match_cols)
        .drop("least")
    )


def _best_matches_per_bucket(
    members: DataFrame, tile_size: Column, match_tile: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Search each bucket in tiles of about ``tile_size`` queries by ``tile_size`` members."""
    height = ceil(col("askers") / tile_size)
    width = ceil(col("members") / tile_size)
    row = pmod(F.hash("id"), height)
    column = pmod(xxhash64("id"), width)
    query_tiles = when(
        col("asking"), sequence(row * width, (row + 1) * width - 1)
    ).otherwise(array())
    member_tiles = sequence(column, height * width - 1, width)
    tiled = members.withColumn("tile", explode(array_union(member_tiles, query_tiles)))
    is_query = (col("asking") & (floor(col("tile") / width) == row)).alias("asking")
    was_halved = (2 * col("members") <= col("before")).alias("halved")
    tiles = tiled.select(
        "bucket", "tile", was_halved, is_query, "place", "skipped", "id", "elements"
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(
        match_tile, "id string, other string, similarity double"
    )


def _make_tile_matcher(
    threshold: float, approx_ratio: float, block_size: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds the best match for each member of a tile.

    It continues to split the tile in the same way as :func:`_generate_candidate_matches`.
    """

    def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's run index and offset within the run, for consecutive runs of the given lengths."""
        rows = np.arange(len(lengths)).repeat(lengths)
        return rows, np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        element_lists = tile["elements"].combine_chunks()
        elements = element_lists.flatten().to_numpy()
        sizes = element_lists.value_lengths().to_numpy()
        starts = sizes.cumsum() - sizes
        float_sizes = sizes.astype(np.float32)
        best_scores = np.zeros(len(tile))
        best_matches = np.zeros(len(tile), np.int64)

        def gather_elements(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows, offsets = expand_runs(sizes[members])
            return rows, elements[starts[members][rows] + offsets]

        def update_best_matches(
            queries: np.ndarray, targets: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            similarity = overlap / (sizes[queries] + sizes[targets] - overlap)
            is_better = (similarity > best_scores[queries]) | (
                (similarity == best_scores[queries]) & (targets > best_matches[queries])
            )
            best_scores[queries[is_better]], best_matches[queries[is_better]] = (
                similarity[is_better],
                targets[is_better],
            )
            return similarity

        def compare_all_pairs(queries: np.ndarray, targets: np.ndarray) -> None:
            combined = (
                queries if queries is targets else np.concatenate([queries, targets])
            )
            rows, values = gather_elements(combined)
            distinct, columns = np.unique(values, return_inverse=True)
            incidence = np.zeros((len(distinct), len(combined)), bool)
            incidence[columns, rows] = True
            incidence = incidence[np.bincount(columns) > 1].astype(np.float32)
            overlap = (
                incidence[:, : len(queries)].T.copy() @ incidence[:, -len(targets) :]
            )
            overlap[queries[:, None] == targets] = 0
            # This ratio is monotonic in the Jaccard similarity, so it has the same argmax.
            closest = (
                overlap / np.add.outer(float_sizes[queries], float_sizes[targets])
            ).argmax(axis=1)
            update_best_matches(
                queries,
                targets[closest],
                overlap[np.arange(len(queries)), closest].astype(float),
            )

        def compare_with_smallest(members: np.ndarray) -> np.ndarray:
            smallest, (rows, values) = members[
                [sizes[members].argmin()]
            ], gather_elements(members)
            overlap = np.bincount(
                rows, np.isin(values, gather_elements(smallest)[1])
            ) * (members != smallest)
            similarity = update_best_matches(
                members, smallest.repeat(len(members)), overlap
            )
            closest = np.flatnonzero(similarity == similarity.max())[-1:]
            update_best_matches(smallest, members[closest], overlap[closest])
            return similarity

        def split_bucket(
            members: np.ndarray,
            is_query: np.ndarray,
            position: np.ndarray,
            skipped: np.ndarray,
        ) -> Iterator[tuple]:
            size = sizes[members]
            is_query = is_query & (
                compare_with_smallest(members) <= approx_ratio * (1 - skipped / size)
            )
            remaining_skips = (size * (1 - threshold) + 1e-9).astype(int) - skipped
            rows, steps = expand_runs(
                np.minimum(remaining_skips, size - position - 2) + 1
            )
            position = position[rows] + steps + 1
            skipped = skipped[rows] + steps
            buckets = elements[starts[members][rows] + position]
            order = buckets.argsort(kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
                if len(group) > 1 and is_query[rows[group]].any():
                    yield 2 * len(group) <= len(members), members[
                        rows[group]
                    ], is_query[rows[group]], position[group], skipped[group]

        state = (tile[name].to_numpy() for name in ("asking", "place", "skipped"))
        stack = [
            (tile["halved"][0].as_py(), np.arange(len(tile), dtype=np.int32), *state)
        ]
        while stack:
            was_halved, members, is_query, position, skipped = stack.pop()
            queries = members[is_query]
            if len(members) <= block_size:
                compare_all_pairs(members, members)
            elif was_halved and len(queries) > block_size:
                stack += split_bucket(members, is_query, position, skipped)
            else:
                for row, column in product(
                    range(0, len(queries), block_size),
                    range(0, len(members), block_size),
                ):
                    compare_all_pairs(
                        queries[row : row + block_size],
                        members[column : column + block_size],
                    )
        return pa.table(
            {
                "id": tile["id"],
                "other": tile["id"].take(best_matches),
                "similarity": best_scores,
            }
        ).filter(best_scores > 0)

    return match_tile
