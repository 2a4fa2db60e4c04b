"""Test that cosine similarity search shards vectors without shuffling candidate pairs."""

import random

from firstrung.operators import cosine
from tests.support import executed_plans, make_df, tuples


def test_sharding_preserves_neighbours_without_shuffling_pairs(spark, monkeypatch):
    rng = random.Random(7)
    entries = [
        (f"v{n}", f"f{feature}", rng.randint(1, 9))
        for n in range(120)
        for feature in rng.sample(range(25), 5)
    ]
    vectors_df = make_df(spark, entries, "name string, part string, amount long")
    single_block_result = tuples(cosine.nearest_by_cosine(vectors_df, 3))
    monkeypatch.setattr(cosine, "VECTORS_PER_SHARD", 40)
    with executed_plans(spark) as plans:
        assert (
            tuples(cosine.nearest_by_cosine(vectors_df, 3, 10)) == single_block_result
        )
    shuffles = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "hashpartitioning(" in line
    ]
    shuffle_keys = [line.partition("hashpartitioning(")[2] for line in shuffles]
    assert shuffle_keys and not any(
        "vector#" in key and "other#" in key for key in shuffle_keys
    )
