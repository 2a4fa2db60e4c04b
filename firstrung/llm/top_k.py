"""Exact top-k inner products by norm-bucketed retrieval.

Implements Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). Vectors are sorted by descending norm and split into buckets, which are searched in
that order. A query's current k-th best score is its *threshold* (the ``bar`` column). Dividing it by
the query's norm and a bucket's maximum norm gives the minimum cosine similarity for a match there:

- Above 1, the bucket and all later ones are skipped.
- If it is high, only directions close to the query's can match, so coordinate pruning works best.
- Otherwise, vectors are pruned by norm.

The remaining candidates are verified with exact integer products. Buckets have a fixed number of
rows, so equal norms cannot cause skew. Each task processes a *tile*: a group of buckets paired with
a group of query blocks, both bounded in size. A query is therefore shuffled once per bucket group,
its threshold rises from bucket to bucket within the task, and only its top k for the whole group
are emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    sqrt,
    transform,
    when,
)

from firstrung.llm.blocks import list_view
from firstrung.llm.parcels import pack, unpack
from firstrung.llm.scratch import temporary_tables, store
from firstrung.operators.ordering import with_row_number
from firstrung.operators.ranking import top_n_per_group
from firstrung.session import shuffle_partitions

# A score that overflows a long is stored as the clamped value, the overflow sign and the exact value in binary.
_MATCHES = "query_id long, vec_id long, score long, overflow long, wide binary"

# Two's complement of this width holds any inner product of doubles, and same-sign values sort in numeric order.
_WIDE_BYTES = 264

_NO_BAR, _MAX_LONG = -(2**63), 2**63 - 1
_NO_MATCHES = np.empty((3, 0), np.int64)

# Tolerance applied to floating-point bounds so that rounding errors never prune a match.
_SLACK = 1e-6

# Number of a query's largest coordinates used for coordinate pruning.
_FOCUS = 8

# Growth factor for the total number of buckets searched per pass. Thresholds are updated between passes.
_GROWTH = 8

# Maximum number of buckets and of query blocks per tile.
_SHELF, _PARTY = 64, 32


def quantized(vector: Column | str, scale: int = 256, wide: bool = False) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if that is non-finite or overflows the output type.

    The output type is long, or double if ``wide`` is set, which can also hold the largest quantized floats.
    """

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        floored = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return floored.when(F.abs(scaled) < float("inf"), scaled) if wide else floored

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    bucket_size: int = 1024,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer-valued ``vector``. A query never matches its own id,
    and ties go to the smaller id. ``bucket_size`` and ``block_size`` have no effect on the result.

    Components are integers or doubles of any magnitude, and ranks always follow the exact products.
    A match whose product overflows a long keeps its rank and has a null ``score``.

    Rows are dropped if their id, their vector or any component is null or non-finite. Shorter
    vectors are zero-padded. Rows are deduplicated, and queries that share an id share one ranking.
    Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for")
    spark = vectors.sparkSession
    dtypes = (_infer_component_dtype(queries), _infer_component_dtype(vectors))
    order = [desc("overflow"), desc("score"), desc("wide"), "vec_id"]
    top_k = spark.createDataFrame([], f"{_MATCHES}, rank int")
    with temporary_tables(spark) as materialize:
        buckets = materialize(
            _pack_groups(
                _assign_groups_by_norm(
                    materialize(_filter_valid_vectors(vectors)), bucket_size
                ),
                ["vec_id"],
            )
        )
        grouped_queries = _assign_groups_by_norm(
            materialize(_filter_valid_vectors(queries)), block_size
        )
        first, num_buckets, num_blocks = (
            0,
            buckets.count(),
            -(-grouped_queries.count() // block_size),
        )
        while num_blocks and first < num_buckets:
            last = min(_GROWTH * first, num_buckets - 1)
            current_buckets = buckets.filter(col("number").between(first, last))
            active_queries = _filter_active_queries(
                grouped_queries,
                top_k,
                k,
                current_buckets.agg(F.max("longest")).first()[0],
            )
            tiles = _build_tiles(
                current_buckets,
                last + 1 - first,
                _pack_groups(active_queries, ["vec_id", "bar"]),
                num_blocks,
            )
            new_matches = tiles.groupBy("tile").applyInArrow(
                lambda tile: _search_tile(tile, k, dtypes), _MATCHES
            )
            matches = top_k.drop("rank").union(new_matches)
            top_k, first = (
                materialize(top_n_per_group(matches, ["query_id"], order, k, "rank")),
                last + 1,
            )
        score = when(col("overflow") == 0, col("score")).alias("score")
        return store(top_k.select("query_id", "rank", "vec_id", score))


class VectorBucket:
    """Integer-valued vectors and their ids, one per row, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self._directions = vectors / np.maximum(self.lengths, 1)[:, None]
        self._sorted_by: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices with the indices of all vectors that may meet their thresholds."""
        query_norms = np.linalg.norm(queries, axis=1)
        min_projections = (
            np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _SLACK)
        )
        prefix_sizes = np.searchsorted(-self.lengths, -min_projections, "right")
        min_cosines = min_projections / max(self.lengths[0], 1)
        # Coordinate pruning is effective once the non-focus coordinates alone cannot reach the threshold.
        residual_norms = np.linalg.norm(np.sort(np.abs(queries))[:, :-_FOCUS], axis=1)
        prune_by_coordinates = (min_cosines * query_norms > residual_norms) & (
            4 * prefix_sizes > len(self.ids)
        )
        for i in np.flatnonzero(prune_by_coordinates):
            yield np.array([i]), self._close_to(
                queries[i] / query_norms[i], min_projections[i]
            )
        # Queries whose prefix sizes are within a factor of two are verified in one matrix product.
        norm_pruning_indices = np.flatnonzero(
            ~prune_by_coordinates & (prefix_sizes > 0)
        )
        tiers = np.ceil(np.log2(prefix_sizes[norm_pruning_indices]))
        for tier in np.unique(tiers):
            query_indices = norm_pruning_indices[tiers == tier]
            yield query_indices, np.arange(prefix_sizes[query_indices].max())

    def _close_to(self, direction: np.ndarray, min_projection: float) -> np.ndarray:
        """Return the indices of vectors whose projection onto the unit ``direction`` may reach ``min_projection``.

        The maximum angle gives a feasible range for the direction's largest coordinate. For vectors in
        that range, the inner product is computed over the focus coordinates and upper-bounded over the rest.
        """
        focus_dims = np.argsort(-np.abs(direction))[:_FOCUS]
        if focus_dims[0] not in self._sorted_by:
            order = np.argsort(self._directions[:, focus_dims[0]])
            self._sorted_by[focus_dims[0]] = (
                order,
                self._directions[order, focus_dims[0]],
            )
        order, values = self._sorted_by[focus_dims[0]]
        axis_angle, max_angle = np.arccos(
            np.clip([direction[focus_dims[0]], min_projection / self.lengths[0]], -1, 1)
        )
        low, high = np.cos(
            np.clip([axis_angle + max_angle, axis_angle - max_angle], 0, np.pi)
        )
        indices = order[slice(*np.searchsorted(values, [low - _SLACK, high + _SLACK]))]
        focus_values = self._directions[indices[:, None], focus_dims]
        residual_bound_sq = (1 + _SLACK - (focus_values**2).sum(axis=1)) * (
            1 + _SLACK - (direction[focus_dims] ** 2).sum()
        )
        return indices[
            (focus_values @ direction[focus_dims] + np.sqrt(residual_bound_sq))
            * self.lengths[indices]
            >= min_projection
        ]


def _infer_component_dtype(rows: DataFrame) -> type:
    """Return the 64-bit NumPy dtype that represents the vector components exactly."""
    return (
        np.float64
        if rows.select("vector").dtypes[0][1] in ("array<float>", "array<double>")
        else np.int64
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("vector").cast(
        "array<long>" if _infer_component_dtype(rows) is np.int64 else "array<double>"
    )
    typed = rows.select(col("vec_id").cast("long"), vector)
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    with_norm = typed.withColumn("length", sqrt(squared_norm))
    return with_norm.filter(col("vec_id").isNotNull() & is_finite).distinct()


def _assign_groups_by_norm(rows: DataFrame, size: int) -> DataFrame:
    """Split rows into groups of ``size`` by descending norm, adding the group index as ``number``."""
    ranked = with_row_number(rows, [desc("length"), "vec_id"], "place")
    return ranked.withColumn("number", expr(f"(place - 1) div {size}"))


def _pack_groups(rows: DataFrame, leading_cols: list[str]) -> DataFrame:
    """Serialize each group into one payload whose records hold ``leading_cols`` followed by the raw component bits."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        values, offsets = list_view(group["vector"].combine_chunks())
        has_value = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
        matrix = np.zeros(has_value.shape, values.dtype)
        matrix[has_value] = values
        payload = pack(
            np.vstack(
                [
                    *(group[name].to_numpy() for name in leading_cols),
                    matrix.view(np.int64).T,
                ]
            )
        )
        return pa.table(
            {
                "number": group["number"][:1],
                "longest": group["length"][:1],
                "parcel": [payload],
            }
        )

    return rows.groupBy("number").applyInArrow(
        pack_group, "number long, longest double, parcel binary"
    )


def _filter_active_queries(
    queries: DataFrame, top_k: DataFrame, k: int, longest: float
) -> DataFrame:
    """Add each query's threshold as ``bar`` and keep the queries that a vector of norm ``longest`` could still match."""
    thresholds = top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    with_threshold = queries.join(thresholds, "vec_id", "left").withColumn(
        "bar", coalesce("score", lit(_NO_BAR))
    )
    return with_threshold.filter(col("bar") <= col("length") * longest * (1 + _SLACK))


def _build_tiles(
    buckets: DataFrame, num_buckets: int, blocks: DataFrame, num_blocks: int
) -> DataFrame:
    """Group buckets and query blocks round-robin, and replicate each to every ``tile`` that uses its group."""
    num_partitions = shuffle_partitions(buckets.sparkSession)
    bucket_groups = max(-(-num_buckets // _SHELF), min(num_buckets, num_partitions))
    query_groups = max(
        -(-num_blocks // _PARTY), min(num_blocks, num_partitions // bucket_groups)
    )
    bucket_tiles = expr(
        f"sequence(number % {bucket_groups}, {bucket_groups * query_groups - 1}L, {bucket_groups}L)"
    )
    query_tiles = expr(
        f"sequence(number % {query_groups} * {bucket_groups}, (number % {query_groups} + 1) * {bucket_groups} - 1)"
    )
    tiled_buckets = buckets.select(
        explode(bucket_tiles).alias("tile"), "longest", "parcel"
    )
    tiled_queries = blocks.select(
        explode(query_tiles).alias("tile"), col("parcel").alias("queries")
    )
    return tiled_buckets.unionByName(
        tiled_queries, allowMissingColumns=True
    ).repartition(num_partitions, "tile")


def _search_tile(tile: pa.Table, k: int, dtypes: tuple[type, type]) -> pa.Table:
    buckets = (
        tile.select(["longest", "parcel"])
        .drop_null()
        .sort_by([("longest", "descending")])
    )
    matches = [
        _search_bucket_group(unpack(block.as_py()), buckets, k, dtypes)
        for block in tile["queries"].drop_null()
    ]
    query_ids, ids, scores = np.hstack([_NO_MATCHES, *matches])
    clamped = np.clip(scores, _NO_BAR, _MAX_LONG)
    overflow = np.sign(scores - clamped)
    wide = np.full(len(scores), None)
    for i in np.flatnonzero(overflow):
        wide[i] = scores[i].to_bytes(_WIDE_BYTES, signed=True)
    long_cols = np.array([query_ids, ids, clamped, overflow], np.int64)
    return pa.table(
        [*long_cols, pa.array(wide, pa.binary())],
        ["query_id", "vec_id", "score", "overflow", "wide"],
    )


def _search_bucket_group(
    block: np.ndarray, buckets: pa.Table, k: int, dtypes: tuple[type, type]
) -> np.ndarray:
    """Return (query id, vector id, score) for each query's top ``k`` matches in ``buckets`` that meet its threshold."""
    query_ids = block[0]
    thresholds = block[1]
    query_matrix = block[2:].view(dtypes[0])
    top_k = _NO_MATCHES
    query_norm_bounds = np.linalg.norm(query_matrix, axis=0) * (1 + _SLACK)
    for max_norm, payload in zip(buckets["longest"].to_pylist(), buckets["parcel"]):
        if (thresholds > query_norm_bounds * max_norm).all():
            break
        records = unpack(payload.as_py())
        num_dims, matrices = max(len(query_matrix), len(records) - 1), (
            query_matrix,
            records[1:].view(dtypes[1]),
        )
        queries, vectors = (
            np.pad(matrix, [(0, num_dims - len(matrix)), (0, 0)]).T
            for matrix in matrices
        )
        bucket = VectorBucket(records[0], vectors)
        matches = [top_k]
        for query_indices, vector_indices in bucket.candidates(queries, thresholds):
            rows, ids, scores = _verify_candidates(
                query_ids[query_indices],
                thresholds[query_indices],
                queries[query_indices],
                bucket,
                vector_indices,
                k,
            )
            matches.append(
                np.stack([query_indices[rows.astype(np.int64)], ids, scores])
            )
        top_k = np.hstack(matches)
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k].astype(np.int64)] = np.clip(
            top_k[2, ranks == k], _NO_BAR, _MAX_LONG
        )
        top_k = top_k[:, ranks <= k]
    return np.stack([query_ids[top_k[0].astype(np.int64)], top_k[1], top_k[2]])


def _verify_candidates(
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    queries: np.ndarray,
    bucket: VectorBucket,
    indices: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return (query index, vector id, score) for each query's top ``k`` candidates that meet its threshold."""
    indices = indices[np.argsort(bucket.ids[indices])]
    ids = bucket.ids[indices]
    vectors = bucket.vectors[indices]
    score_bound = np.linalg.norm(queries, axis=1).max() * bucket.lengths[0]
    if not score_bound * (1 + _SLACK) < _MAX_LONG:
        return _verify_candidates_bigint(
            query_ids, thresholds, queries, ids, vectors, k
        )
    # Below 2**53 every partial sum is exact in floating point, where matrix products are fast.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    scores = (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)
    scores[query_ids[:, None] == ids] = _NO_BAR
    cutoff = np.maximum(thresholds, _NO_BAR + 1)[:, None]
    if len(ids) > k:
        cutoff = np.maximum(cutoff, np.partition(scores, -k, axis=1)[:, [-k]])
    is_tied = scores == cutoff
    rows, columns = np.nonzero(
        (scores > cutoff) | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
    )
    return np.stack([rows, ids[columns], scores[rows, columns]])


def _verify_candidates_bigint(
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Verify candidates with arbitrary-precision integers. These are slow, so prune by floating-point bounds first."""
    to_bigint, matches = np.frompyfunc(int, 1, 1), []
    float_vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    for row, (query, threshold) in enumerate(zip(queries, thresholds.tolist())):
        not_self, threshold = ids != query_ids[row], (
            -np.inf if threshold == _NO_BAR else threshold
        )
        approx_scores = float_vectors @ query
        error = _SLACK * np.linalg.norm(query) * norms
        is_bounded = not_self & np.isfinite(approx_scores + error)
        lower_bounds = np.sort((approx_scores - error)[is_bounded])
        cutoff = max(
            float(threshold), lower_bounds[-k] if len(lower_bounds) >= k else -np.inf
        )
        indices = np.flatnonzero(
            not_self & ~(is_bounded & (approx_scores + error < cutoff))
        )
        scores = to_bigint(vectors[indices]) @ to_bigint(query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        matches += [
            (row, int(ids[indices[i]]), scores[i])
            for i in top_indices
            if scores[i] >= threshold
        ]
    return np.array(matches, object).reshape(-1, 3).T
