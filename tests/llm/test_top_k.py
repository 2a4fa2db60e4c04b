import numpy as np
import pytest

from firstrung.llm import top_k
from firstrung.llm.queries import nearest_vectors
from firstrung.llm.top_k import VectorBucket, quantized, top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import evaluate, make_df, tuples


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id long, vector array<long>").repartition(3)
    )


def brute_force_top_k(queries, vectors, k):
    ranked = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        ranked += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return [
        (*match, score if -(2**63) <= score < 2**63 else None)
        for *match, score in sorted(ranked)
    ]


def make_synthetic_vectors(distribution):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(700, 12))
    return {
        "unequal lengths": 30 * noise * rng.lognormal(0, 1.5, (700, 1)),
        "tight clusters": 200 * rng.normal(size=(9, 12))[rng.integers(9, size=700)]
        + 4 * noise,
        "ties and copies": rng.integers(-1, 2, (700, 3)),
        "beyond exact floats": 400_000_000 + 3 * noise,
    }[distribution].astype(np.int64)


@pytest.mark.parametrize(
    "shape",
    ["unequal lengths", "tight clusters", "ties and copies", "beyond exact floats"],
)
def test_search_matches_brute_force(spark, shape):
    rows = list(enumerate(make_synthetic_vectors(shape).tolist()))
    result = top_inner_products(
        table(spark, rows[::10]), table(spark, rows), 5, bucket_size=64, block_size=32
    )
    assert sorted(tuples(result)) == brute_force_top_k(rows[::10], rows, 5)


@pytest.mark.parametrize(("shelf", "party"), [(64, 32), (5, 2)])
def test_tiling_handles_ties_across_buckets_and_blocks(
    spark, configure, monkeypatch, shelf, party
):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(top_k, "_SHELF", shelf)
    monkeypatch.setattr(top_k, "_PARTY", party)
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (700, 4)).tolist()))
    result = top_inner_products(
        table(spark, rows[::10]), table(spark, rows), 5, bucket_size=10, block_size=16
    )
    assert sorted(tuples(result)) == brute_force_top_k(rows[::10], rows, 5)


@pytest.mark.parametrize("shape", ["unequal lengths", "tight clusters"])
def test_pruning_skips_most_inner_products_without_false_negatives(shape):
    vectors = make_synthetic_vectors(shape)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    queries = vectors[::7]
    scores = queries @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -5]
    is_candidate = np.zeros(scores.shape, bool)
    for query_indices, vector_indices in VectorBucket(
        np.arange(len(vectors)), vectors
    ).candidates(queries, thresholds):
        is_candidate[np.ix_(query_indices, vector_indices)] = True
    assert (
        is_candidate[scores >= thresholds[:, None]].all() and is_candidate.mean() < 0.25
    )


def test_handles_edge_case_vectors(spark):
    valid = [
        (1, [2, 0]),
        (2, [-3, -1, 9]),
        (3, [0, 0]),
        (4, []),
        (5, [-1]),
        (8, [2**62, 1]),
    ]
    invalid = [(6, None), (7, [1, None]), (None, [5, 5])]
    df = table(spark, [*valid, valid[0], *invalid])
    assert sorted(
        tuples(top_inner_products(df, df, 5, bucket_size=2))
    ) == brute_force_top_k(valid, valid, 5)
    assert sorted(
        tuples(top_inner_products(df, df, 1, bucket_size=2))
    ) == brute_force_top_k(valid, valid, 1)


@pytest.mark.parametrize("k", [2, 20])
def test_ranking_is_exact_at_and_beyond_int64_limits(spark, k):
    hi = 2**63 - 1
    extremes = [
        [hi, 0],
        [hi, 1],
        [hi, 2],
        [hi, -hi],
        [hi - 1, -hi],
        [-hi, -3],
        [-hi, -2],
        [-hi, -1],
        [hi, 1],
    ]
    rows = list(enumerate([[1, 1], [-1, -1], [0, 0], [-hi - 1], *extremes]))
    result = top_inner_products(
        table(spark, rows), table(spark, rows), k, bucket_size=4
    )
    assert sorted(tuples(result)) == brute_force_top_k(rows, rows, k)


def test_finite_embeddings_are_valid_queries_and_candidates(spark, tmp_path):
    finite = [
        (0, [1.0, 0.0]),
        (50, [2e7, 0.0]),
        (100, [-0.5, 2.0**127]),
        (1, [0.25, -0.5]),
        (2, [0.75, 2.0**126]),
    ]
    rows = [*finite, (3, [float("inf"), 0.0]), (150, [float("nan"), 1.0])]
    make_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    scaled = [
        (key, [int(256 * component) for component in vector]) for key, vector in finite
    ]
    assert sorted(tuples(nearest_vectors(spark, str(tmp_path)))) == brute_force_top_k(
        scaled[:3], scaled, 5
    )


def test_quantization_rounds_components_down(spark):
    vectors = [[0.5, -0.001, 0.0], [float("nan"), float("inf"), None, 3e38], None]
    assert evaluate(spark, quantized, vectors, "array<float>") == [
        [128, -1, 0],
        [None] * 4,
        None,
    ]


def test_empty_queries_or_vectors(spark):
    df = table(spark, [(1, [1]), (2, [2])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(df, empty_df).count()
        == top_inner_products(empty_df, df).count()
        == 0
    )
