"""Exact cosine nearest-neighbour search over sparse, non-negative vectors.

A self-join on features would be close to a cross join, because a few features occur in almost
every vector. This search uses prefix filtering instead (Bayardo, Ma and Srikant, "Scaling Up All
Pairs Similarity Search", 2007):

1. Sort the vectors by their most discriminative feature and split them into fixed-size blocks.
2. Search within each block to get a similarity threshold (``bar``) that each vector's true
   neighbours must reach.
3. Skip each vector's common features, as long as their combined norm stays well below its threshold.
   Generate candidates from the remaining features and keep those that could still reach it.
4. Verify the candidates on the full vectors, with one matrix product per pair of blocks.

Blocks are grouped into shards, and steps 3 and 4 run per pair of shards, so partial dot products
are never shuffled. No task holds more than two shards, and no true neighbour is missed.

Task functions are nested so that they are serialized by value and executors do not need this package.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, stage
from firstrung.operators.ordering import with_row_number
from firstrung.operators.ranking import top_n_per_group

# Similarities equal to this many decimals are ties. The threshold is lowered by a margin to keep all ties.
TIE_DECIMALS = 9
_MARGIN = 1e-8

BLOCK_SIZE = 512

# Approximate number of vectors across all blocks of a shard.
VECTORS_PER_SHARD = 8192

# Maximum norm of a vector's skipped features, as a fraction of its threshold.
# Lower values generate more candidates but prune them more aggressively.
_LEFT_OUT_SHARE = 0.8

# Features in more than this many vectors of a block use a dense matrix product instead of pairwise products.
_DENSE_FROM = 32

_PAIR = "vector string, home long, bar double, other string, block long"
_MATCH = "vector string, other string, similarity double, rounded double"


def nearest_by_cosine(
    entries: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours among the vectors that share a feature with it.

    ``entries`` has three columns: the vector's name, a feature and its positive value. The result has
    ``vector``, a 1-based ``rank``, ``other`` and ``similarity``. Ties are broken by ascending ``other``.
    """
    vectors = _assign_blocks(
        checkpoint(entries.toDF("vector", "feature", "value")), block_size
    )
    match_within_block, filter_candidates, verify_candidates = _build_task_functions(k)
    local_matches = checkpoint(
        vectors.groupBy("block").applyInArrow(match_within_block, _MATCH)
    )

    blocks_per_shard = math.ceil(VECTORS_PER_SHARD / block_size)
    pairs = stage(
        _generate_candidates(
            vectors, local_matches, k, blocks_per_shard, filter_candidates
        )
    )
    cross_block_matches = _verify_candidates(
        vectors, pairs, blocks_per_shard, verify_candidates
    )
    top_k = top_n_per_group(
        local_matches.union(cross_block_matches),
        ["vector"],
        [desc("rounded"), "other"],
        k,
        "rank",
    )
    return top_k.select("vector", "rank", "other", "similarity")


def _assign_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``vector`` with its ``block``, ``norm`` and the features it shares with others (``parts``)."""
    feature_counts = entries.groupBy("feature").agg(count("*").alias("holders"))
    is_shared = col("holders") > 1
    component = struct(
        xxhash64("feature").alias("feature"),
        col("value").cast("double").alias("value"),
        "holders",
    )
    scored_feature = struct(col("value") / ln("holders"), "feature")
    vectors = (
        lookup_join(entries, feature_counts, ["feature"], "left")
        .groupBy("vector")
        .agg(
            sqrt(F.sum(col("value") ** 2)).alias("norm"),
            collect_list(when(is_shared, component)).alias("parts"),
            F.max(when(is_shared, scored_feature))["feature"].alias("topic"),
        )
    )
    numbered = with_row_number(vectors, ["topic", "vector"], "number")
    return numbered.select(
        "vector",
        floor((col("number") - 1) / block_size).alias("block"),
        "norm",
        "parts",
    )


def _generate_candidates(
    vectors: DataFrame,
    local_matches: DataFrame,
    k: int,
    blocks_per_shard: int,
    filter_fn: Callable,
) -> DataFrame:
    """Pair each ``vector`` and its ``home`` block with every ``other`` in another ``block`` that may reach its threshold."""
    # Among identical vectors, only the first k + 1 by name can ever be selected.
    canonical = vectors.withColumn("parts", sort_array("parts"))
    eligible = top_n_per_group(canonical, ["norm", "parts"], ["vector"], k + 1, "rank")
    shards = sequence(
        lit(0), lit((vectors.agg(F.max("block")).first()[0] or 0) // blocks_per_shard)
    )
    probes = (
        _select_probe_features(vectors, local_matches, k)
        .groupBy("vector", col("home").alias("block"), "norm", "bar", "left_out")
        .agg(collect_list(struct("feature", "value")).alias("parts"))
    )
    return _apply_to_shard_pairs(
        probes, eligible.drop("rank"), shards, blocks_per_shard, filter_fn, _PAIR
    )


def _verify_candidates(
    vectors: DataFrame, pairs: DataFrame, blocks_per_shard: int, verify_fn: Callable
) -> DataFrame:
    """Score the candidate pairs on the full vectors and return the matches.

    A vector is sent once to each shard that needs it, with the blocks to compare it against in ``meets``.
    """
    queries = (
        pairs.select("vector", "bar", col("block").alias("met"))
        .distinct()
        .groupBy("vector", "bar")
    )
    targets = (
        pairs.select(col("other").alias("vector"), col("home").alias("met"))
        .distinct()
        .groupBy("vector")
    )
    sides = (
        lookup_join(side.agg(collect_list("met").alias("meets")), vectors, ["vector"])
        for side in (queries, targets)
    )
    shards = array_distinct(
        transform("meets", lambda block: floor(block / blocks_per_shard))
    )
    return _apply_to_shard_pairs(*sides, shards, blocks_per_shard, verify_fn, _MATCH)


def _apply_to_shard_pairs(
    queries: DataFrame,
    targets: DataFrame,
    shards: Column,
    blocks_per_shard: int,
    task_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``task_fn`` to each pair of query and target shards, replicating every row to its ``shards``."""
    own_shard = floor(col("block") / blocks_per_shard)

    def replicate(
        df: DataFrame, is_query: bool, own_shard_col: str, other_shard_col: str
    ) -> DataFrame:
        columns = {
            "features": col("parts.feature"),
            "values": col("parts.value"),
            "visiting": lit(is_query),
        }
        return (
            df.withColumns(columns | {own_shard_col: own_shard})
            .drop("parts")
            .withColumn(other_shard_col, explode(shards))
        )

    tile_keys = "visiting_shard", "hosting_shard"
    combined = replicate(queries, True, *tile_keys).unionByName(
        replicate(targets, False, *tile_keys[::-1]), allowMissingColumns=True
    )
    return combined.groupBy(*tile_keys).applyInArrow(task_fn, schema)


def _select_probe_features(
    vectors: DataFrame, local_matches: DataFrame, k: int
) -> DataFrame:
    """Return the features each vector uses to find candidates, and the squared norm of the rest (``left_out``).

    Features with the lowest ratio of weight to frequency are skipped first.
    """
    thresholds = local_matches.groupBy("vector").agg(
        when(count("*") == k, F.min("similarity")).alias("bar")
    )
    with_threshold = vectors.join(thresholds, "vector", "left").fillna({"bar": 0.0})
    components = with_threshold.select(
        "vector", col("block").alias("home"), "bar", "norm", inline("parts")
    )
    weight = col("unit") ** 2
    window = Window.partitionBy("vector")
    cumulative_weight = F.sum(weight).over(
        window.orderBy(weight / col("holders"), "feature")
    )
    is_skipped = col("so_far") < (_LEFT_OUT_SHARE * col("bar")) ** 2
    return (
        components.withColumn("unit", col("value") / col("norm"))
        .withColumn("so_far", cumulative_weight)
        .withColumn(
            "left_out",
            F.max(when(is_skipped, col("so_far")).otherwise(0.0)).over(window),
        )
        .filter(~is_skipped)
    )


def _build_task_functions(k: int) -> tuple[Callable, Callable, Callable]:
    """Build the ``applyInArrow`` functions for steps 2, 3 and 4 of a search for ``k`` neighbours."""

    def to_coo(vectors: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the vectors as row, feature and value arrays (COO format), sorted by feature."""
        features, values = (
            vectors[name].combine_chunks().flatten().to_numpy()
            for name in ("features", "values")
        )
        rows = np.arange(len(vectors)).repeat(pc.list_value_length(vectors["features"]))
        order = features.argsort()
        return rows[order], features[order], values[order]

    def compute_dot_products(
        shape: tuple[int, int], *sides: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        (rows, features, values), (target_rows, target_features, target_values) = sides
        starts = target_features.searchsorted(features)
        match_counts = target_features.searchsorted(features, "right") - starts

        dense_features = np.unique(features[match_counts > _DENSE_FROM])
        dense = [np.zeros((length, len(dense_features))) for length in shape]
        for matrix, (side_rows, side_features, side_values) in zip(dense, sides):
            is_dense = np.isin(side_features, dense_features)
            matrix[
                side_rows[is_dense],
                dense_features.searchsorted(side_features[is_dense]),
            ] = side_values[is_dense]
        dots = dense[0] @ dense[1].T

        match_counts[match_counts > _DENSE_FROM] = 0
        query_idx = np.repeat(np.arange(len(rows)), match_counts)
        target_idx = (
            np.arange(len(query_idx))
            + (starts + match_counts - match_counts.cumsum())[query_idx]
        )
        np.add.at(
            dots.ravel(),
            rows[query_idx] * shape[1] + target_rows[target_idx],
            values[query_idx] * target_values[target_idx],
        )
        return dots

    def find_top_matches(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("vector")
        dots = compute_dot_products(
            (len(queries), len(targets)), to_coo(queries), to_coo(targets)
        )
        similarity = np.minimum(dots / np.outer(queries["norm"], targets["norm"]), 1)
        self_idx = (
            pc.index_in(queries["vector"], targets["vector"]).fill_null(-1).to_numpy()
        )
        similarity[self_idx >= 0, self_idx[self_idx >= 0]] = 0
        if "bar" in queries.column_names:
            similarity[similarity < queries["bar"].to_numpy()[:, None] - _MARGIN] = 0
        rounded = np.where(similarity > 0, similarity.round(TIE_DECIMALS), -1)
        top_k = np.argsort(-rounded, kind="stable")[:, :k]
        rows, ranks = np.nonzero(np.take_along_axis(similarity, top_k, axis=1))
        columns = top_k[rows, ranks]
        return pa.table(
            {
                "vector": queries["vector"].take(rows),
                "other": targets["vector"].take(columns),
                "similarity": similarity[rows, columns],
                "rounded": rounded[rows, columns],
            }
        )

    def match_within_block(block: pa.Table) -> pa.Table:
        components = block["parts"].combine_chunks()
        for name in ("feature", "value"):
            block = block.append_column(
                f"{name}s",
                pa.ListArray.from_arrays(
                    components.offsets, components.values.field(name)
                ),
            )
        return find_top_matches(block, block)

    def group_by_side_and_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[int, pa.Table]]:
        tile = pa.Table.from_batches(batches)
        for side in (
            tile.filter(tile["visiting"]),
            tile.filter(pc.invert(tile["visiting"])),
        ):
            yield {
                block: side.filter(pc.equal(side["block"], block))
                for block in side["block"].unique().to_pylist()
            }

    def to_normalized_coo(vectors: pa.Table) -> tuple[np.ndarray, ...]:
        rows, features, values = to_coo(vectors)
        return rows, features, values / vectors["norm"].to_numpy()[rows]

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_blocks, target_blocks = group_by_side_and_block(batches)
        index = {
            block: to_normalized_coo(targets)
            for block, targets in target_blocks.items()
        }
        for query_block, queries in query_blocks.items():
            probes = to_normalized_coo(queries)
            query_info = queries.select(["vector", "block", "bar"])
            threshold, skipped_weight = (
                queries[name].to_numpy()[:, None] for name in ("bar", "left_out")
            )
            for block in target_blocks.keys() - {query_block}:
                targets, target_coo = (
                    target_blocks[block].select(["vector", "block"]),
                    index[block],
                )
                dot = compute_dot_products(
                    (len(queries), len(targets)), probes, target_coo
                )
                probed_weight = compute_dot_products(
                    dot.shape,
                    (*probes[:2], np.ones_like(probes[2])),
                    (*target_coo[:2], target_coo[2] ** 2),
                )
                # Cauchy-Schwarz: the skipped features can only overlap the target's weight outside the probed features.
                upper_bound = dot + np.sqrt(
                    skipped_weight * (1 + _MARGIN - probed_weight)
                )
                rows, columns = np.nonzero(
                    (dot > 0) & (upper_bound >= threshold - _MARGIN)
                )
                pairs = [*query_info.take(rows).columns, *targets.take(columns).columns]
                yield from pa.table(
                    pairs, ["vector", "home", "bar", "other", "block"]
                ).to_batches()

    def index_by_paired_block(vectors: pa.Table) -> dict[int, np.ndarray]:
        paired_blocks = vectors["meets"].combine_chunks()
        rows = paired_blocks.value_parent_indices().to_numpy()
        blocks = paired_blocks.flatten().to_numpy()
        return {block: rows[blocks == block] for block in np.unique(blocks).tolist()}

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_blocks, target_blocks = sides = tuple(group_by_side_and_block(batches))
        query_rows, target_rows = (
            {block: index_by_paired_block(vectors) for block, vectors in side.items()}
            for side in sides
        )
        for query_block, block in product(query_blocks, target_blocks):
            if block in query_rows[query_block]:
                queries = query_blocks[query_block].take(query_rows[query_block][block])
                targets = target_blocks[block].take(target_rows[block][query_block])
                yield from find_top_matches(queries, targets).to_batches()

    return match_within_block, filter_candidates, verify_candidates
