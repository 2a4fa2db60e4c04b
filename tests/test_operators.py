"""Tests for the generic operators against brute-force results, with hot keys spanning many partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from firstrung.operators import cosine, fixed_effects, itemsets, networks
from firstrung.operators.components import with_component
from firstrung.operators.jaccard import find_nearest_sets
from firstrung.operators.joins import find_new_rows, lookup_join
from firstrung.operators.json_paths import json_path_counts
from firstrung.operators.lineage import checkpoint
from firstrung.operators.ordering import (
    SLICE,
    collapse_runs,
    sliced,
    with_row_number,
    with_running_total,
)
from firstrung.operators.quantiles import histogram, quantiles
from firstrung.operators.ranking import first_per_key, last_per_key, top_n_per_group
from tests.support import executed_plans, make_df, get_physical_plan, tuples


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def test_first_and_last_per_key_return_whole_rows(spark):
    versions = [("a", 1, 9, "old"), ("a", 2, 0, "mid"), ("a", 2, 1, None)]
    df = make_df(spark, versions, "key string, x int, y int, v string")
    assert tuples(last_per_key(df, ["key"], ["x", "y"])) == [("a", 2, 1, None)]
    assert tuples(first_per_key(df, ["key"], ["x", "y"])) == [("a", 1, 9, "old")]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2),
        ["key"],
        [desc("id")],
        2,
        "rank",
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert tuples(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_lookup_join_uses_skew_join_with_aggregated_input(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 9 == 0, col("id") % 997)
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_find_new_rows_returns_unmatched_keys(spark):
    assert tuples(find_new_rows(spark.range(8, 12), spark.range(10), "id")) == [
        (10,),
        (11,),
    ]


def test_hot_key_spans_multiple_partitions(spark, like_a_cluster):
    df = spark.range(8000).withColumn("key", lit("hot"))
    sizes = [
        size for _, size in tuples(sliced(df, ["key", "id"]).groupBy(SLICE).count())
    ]
    assert len(sizes) == 8
    assert max(sizes) < 2000


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, like_a_cluster, chance
):
    rows = sorted((chance.choice([5, 5, chance.randrange(50)]), i) for i in range(500))
    df = make_df(
        spark, chance.sample(rows, len(rows)), "value long, number int"
    ).repartition(3)
    order_by = ["value", "number"]
    assert sorted(tuples(with_row_number(df, order_by, "n"))) == [
        (*row, n) for n, row in enumerate(rows, 1)
    ]
    totals = accumulate(value for value, _ in rows)
    assert sorted(tuples(with_running_total(df, order_by, "value", "n"))) == [
        (*r, n) for r, n in zip(rows, totals)
    ]


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.5])
def test_collapse_runs_merges_across_partitions(
    spark, like_a_cluster, configure, chance, change_rate
):
    configure({"spark.sql.shuffle.partitions": 24})
    rows, expected = [], []
    for key, length in {"a": 1, "b": 30, "hot": 400, "z": 7}.items():
        change_counts = accumulate(chance.random() < change_rate for _ in range(length))
        key_rows = [
            (key, time, "x" if n_changes % 2 else None)
            for time, n_changes in enumerate(change_counts)
        ]
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        starts = [{"time": run[0][1]} for run in runs] + [None]
        expected += [
            (key, run[0][2], n + 1, len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]
        rows += key_rows
    result = collapse_runs(
        make_df(spark, rows, "key string, time int, state string"),
        "key",
        ["time"],
        ["state"],
    )
    assert sorted(tuples(result), key=lambda run: (run[0], run[2])) == expected


def test_collapse_runs_counts_duplicates_and_drops_null_keys(spark):
    lengths = {"hot": 100, **{f"{i}": 2 for i in range(200)}}
    rows = [
        (key, 0, "x")
        for key, length in {**lengths, None: 3}.items()
        for _ in range(length)
    ]
    result = collapse_runs(
        make_df(spark, rows, "key string, time int, state string"),
        "key",
        ["time"],
        ["state"],
    )
    assert sorted(tuples(result.select("key", "run_length"))) == sorted(lengths.items())


def test_quantiles_match_numpy(spark, like_a_cluster, chance):
    groups = {
        size: [chance.randrange(-20, 20) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 500)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value long",
    )
    probabilities = {"low": 0, "tenth": 0.1, "half": 0.5, "most": 0.9, "high": 1}
    result = tuples(
        quantiles(histogram(df, ["key"], "value"), ["key"], "value", probabilities)
    )
    assert len(result) == len(groups)
    for key, *values in result:
        assert values == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_json_paths_are_counted_at_any_depth(spark):
    documents = [
        '{"rows": [{"a": [[1, 2.5], {"B": null}], "c": true}, {"c": "x"}, 7]}',
        '{"rows": [{"c": NaN}]}',
        None,
    ]
    df = make_df(
        spark, [("g", text) for text in documents], "label string, text string"
    )
    assert set(tuples(json_path_counts(df, "label", "text", "rows").drop("label"))) == {
        ("a", "array", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[]", "object", 1, 1),
        ("a[][]", "number", 2, 1),
        ("a[].B", "null", 1, 1),
        ("c", "boolean", 1, 1),
        ("c", "string", 1, 1),
    }


def test_deeply_nested_json_paths_use_no_python_udfs(spark):
    text = (
        '{"rows": [{"twice": 1, "twice": 1e999, "a": '
        + "[" * 21
        + '"x"'
        + "]" * 21
        + "}]}"
    )
    df = make_df(spark, [("g", text)], "label string, text string")
    with executed_plans(spark) as plans:
        result = tuples(json_path_counts(df, "label", "text", "rows"))
    assert len(result) == 23 and {
        ("g", "a" + "[]" * 21, "string", 1, 1),
        ("g", "twice", "number", 1, 1),
    } < set(result)
    assert plans and not any("InArrow" in plan or "Python" in plan for plan in plans)


def make_baskets(spark, baskets: list[list[str]]) -> itemsets.Baskets:
    return itemsets.Baskets(
        make_df(spark, zip(baskets), "things array<string>"), "things"
    )


def random_baskets(rng: random.Random) -> list[list[str]]:
    items = [f"i{i:03d}" for i in range(200)]
    baskets = [
        sorted(set(rng.choices(items[:12], k=rng.randrange(7)))) for _ in range(200)
    ]
    return baskets + [items, items[:65], items[:66], items[:129]] + [items[3:8]] * 100


@pytest.mark.parametrize("min_baskets", [1, 2])
def test_frequent_pairs_handle_large_and_duplicate_baskets(
    spark, like_a_cluster, chance, min_baskets
):
    baskets = random_baskets(chance)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    result = make_baskets(spark, baskets).frequent_pairs(min_baskets)
    assert {row[:2]: row[2] for row in tuples(result)} == {
        pair: n for pair, n in counts.items() if n >= min_baskets
    }


def test_frequent_pairs_prune_rare_items_from_large_basket(spark):
    baskets = [["a", "b", *(f"rare{i:06d}" for i in range(100_000))], ["a", "b"]]
    result = make_baskets(spark, baskets).frequent_pairs(2)
    assert tuples(result) == [("a", "b", 2)]


@pytest.mark.parametrize("inline_limit", [itemsets.MAX_INLINE_ITEMS, 3])
def test_frequent_itemsets_match_brute_force(spark, chance, monkeypatch, inline_limit):
    monkeypatch.setattr(itemsets, "MAX_INLINE_ITEMS", inline_limit)
    baskets = random_baskets(chance)
    item_counts = Counter(item for basket in baskets for item in basket)
    counts = Counter(
        (*itemset, *[None] * (4 - size))
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(
            [item for item in basket if item_counts[item] >= 6], size
        )
    )
    result = make_baskets(spark, baskets).frequent_sets(6, 4)
    assert {row[:4]: row[4] for row in tuples(result)} == {
        itemset: n for itemset, n in counts.items() if n >= 6
    }


def test_large_duplicated_basket_is_balanced_across_partitions(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        itemsets,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    result = make_baskets(spark, [[f"i{i:02d}" for i in range(30)]] * 9).frequent_sets(
        5, 4
    )
    assert result.count() == sum(math.comb(30, size) for size in (2, 3, 4))
    partition_sizes = [
        count
        for _, count in tuples(checkpoints[-1].groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_connected_components_handle_long_chains_and_stars(spark, chance):
    nodes = chance.sample(range(700), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:690]
    isolated = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], dst) for dst in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    result = with_component(
        spark.range(700), "id", make_df(spark, edges, "a long, b long"), "root"
    )
    components = [chain, star, cycle, *([node] for node in isolated)]
    assert dict(tuples(result)) == {
        node: min(component) for component in components for node in component
    }


def test_pagerank_matches_exact_solution(spark, chance):
    edges = {(0, node): chance.randrange(1, 500) for node in range(1, 30)}
    edges |= {
        tuple(sorted(chance.sample(range(1, 30), 2))): chance.randrange(1, 9)
        for _ in range(40)
    }
    edges |= {(node, node + 1): 5 for node in range(30, 39)}
    weights = np.zeros((40, 40))
    for (src, dst), weight in edges.items():
        weights[src, dst] = weights[dst, src] = weight
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * weights / weights.sum(axis=0), np.full(40, 0.15 / 40)
    )
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "a long, b long, weight long",
    )
    _, degrees, ranks = zip(*sorted(tuples(networks.pagerank(edges_df))))
    assert ranks == pytest.approx(expected, rel=1e-7)
    assert sum(ranks) == pytest.approx(1, abs=1e-12)
    assert list(degrees) == list((weights > 0).sum(axis=0))


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [
        (src, dst, 10) for clique in cliques for src, dst in combinations(clique, 2)
    ]
    edges += [(node, node + 8, 1) for node in range(32)] + [(100, 101, 5)]
    result = networks.detect_communities(
        make_df(spark, edges, "a long, b long, weight long")
    )
    expected = [
        (node, clique[0], len(clique))
        for clique in [*cliques, [100, 101]]
        for node in clique
    ]
    assert sorted(tuples(result)) == expected


@pytest.mark.parametrize("block_size", [3, 10, 50])
def test_cosine_neighbours_are_exact(
    spark, like_a_cluster, chance, monkeypatch, block_size
):
    monkeypatch.setattr(cosine, "VECTORS_PER_SHARD", 20)
    vectors = {
        f"v{i:02d}": Counter(
            ["common"] * chance.randrange(4)
            + chance.choices("abcdefghijklmnopqrst", k=5)
        )
        for i in range(80)
    }
    vectors |= {f"twin{i:02d}": Counter(common=2, a=1) for i in range(40)}
    vectors |= {
        "scaled": Counter(common=6, a=3),
        "general": Counter(common=1),
        "alone": Counter(z=1),
    }
    vectors |= {"one": Counter(y=1), "two": Counter(y=3, x=1)}
    expected = []
    for name, vector in vectors.items():
        similarities = {
            other_name: sum(vector[key] * other[key] for key in vector)
            / (math.hypot(*vector.values()) * math.hypot(*other.values()))
            for other_name, other in vectors.items()
            if other_name != name and vector.keys() & other.keys()
        }
        nearest = sorted(
            similarities, key=lambda other: (-round(similarities[other], 9), other)
        )[:3]
        expected += [
            (name, rank, other, pytest.approx(similarities[other]))
            for rank, other in enumerate(nearest, 1)
        ]
    entries = [
        (name, *entry) for name, vector in vectors.items() for entry in vector.items()
    ]
    result = cosine.nearest_by_cosine(
        make_df(spark, entries, "name string, part string, amount long"), 3, block_size
    )
    assert sorted(tuples(result)) == sorted(expected, key=lambda row: row[:2])


def test_compared_pair_ratio_decreases_with_vector_count(spark, chance, monkeypatch):
    def measure_pair_ratio(n_vectors: int) -> float:
        entries = []
        for i in range(n_vectors):
            rare = {
                f"t{i % (n_vectors // 20)}-{dim}": chance.randint(3, 9)
                for dim in chance.sample(range(8), 6)
            }
            common = {f"general{dim}": chance.randint(1, 4) for dim in range(4)}
            entries += [(f"v{i}", *entry) for entry in (rare | common).items()]
        checkpoints = []
        monkeypatch.setattr(
            cosine,
            "stage",
            lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
        )
        cosine.nearest_by_cosine(
            make_df(spark, entries, "name string, part string, amount long"), 3, 50
        )
        return checkpoints[0].count() / n_vectors**2

    small_input_ratio = measure_pair_ratio(200)
    large_input_ratio = measure_pair_ratio(1600)
    assert 0 < large_input_ratio < small_input_ratio / 4 and small_input_ratio < 0.1


@pytest.mark.parametrize("max_bucket", [4, 40, 1000])
def test_nearest_sets_preserve_recall_at_any_bucket_size(spark, chance, max_bucket):
    sets = {
        f"s{i}": set(chance.sample("abcdefghijklmn", chance.randint(1, 7)))
        for i in range(700)
    }
    df = make_df(
        spark,
        [(name, sorted(elements)) for name, elements in sets.items()],
        "name string, e array<string>",
    )
    result = tuples(find_nearest_sets(df, max_bucket=max_bucket))
    assert len(result) == len(sets)
    for name, neighbour, similarity in result:
        query_set = sets[name]
        exact = {
            key: len(query_set & other) / len(query_set | other)
            for key, other in sets.items()
            if key != name
        }
        assert similarity == exact.get(neighbour)
        assert max(exact.values()) < 0.6 or similarity >= 0.9 * max(exact.values())


def test_bucket_splitting_is_bounded_for_large_near_duplicate_sets(spark, chance):
    membership = np.array(
        [[element < 50 for element in range(250)] for _ in range(600)]
    )
    for row in membership:
        row[chance.sample(range(50), 3)], row[chance.sample(range(50, 250), 3)] = (
            False,
            True,
        )
    sets = [
        (f"{i:03d}", np.flatnonzero(row).tolist()) for i, row in enumerate(membership)
    ]
    with executed_plans(spark) as plans:
        result = tuples(
            find_nearest_sets(
                make_df(spark, sets, "name string, e array<int>"), max_bucket=100
            )
        )
    overlap = membership.astype(int) @ membership.T - 50 * np.eye(len(sets))
    assert len(plans) < 15
    assert (
        np.array([row[2] for row in result])
        >= 0.9 * (overlap / (100 - overlap)).max(axis=1)
    ).all()


def test_buckets_within_task_limit_split_without_extra_passes(spark, chance):
    sets = [(f"s{i}", sorted(chance.sample(range(30), 6))) for i in range(500)]

    def count_passes(max_bucket: int) -> int:
        with executed_plans(spark) as plans:
            find_nearest_sets(
                make_df(spark, sets, "name string, e array<int>"), max_bucket=max_bucket
            )
        return len(plans)

    assert count_passes(8) == count_passes(1000)


@pytest.mark.parametrize("max_task_sets", [4, 60])
def test_nearest_sets_preserve_recall_when_buckets_exceed_task_limit(
    spark, chance, max_task_sets
):
    sets = {
        f"s{i}": set(chance.sample("abcdefghijklmn", chance.randint(1, 7)))
        for i in range(400)
    }
    df = make_df(
        spark,
        [(name, sorted(elements)) for name, elements in sets.items()],
        "name string, e array<string>",
    )
    result = tuples(find_nearest_sets(df, max_bucket=4, max_task_sets=max_task_sets))
    assert len(result) == len(sets)
    for name, neighbour, similarity in result:
        query_set = sets[name]
        exact = {
            key: len(query_set & other) / len(query_set | other)
            for key, other in sets.items()
            if key != name
        }
        assert similarity == exact.get(neighbour)
        assert max(exact.values()) < 0.6 or similarity >= 0.9 * max(exact.values())


def test_nearest_sets_find_near_duplicates_in_skewed_data(
    spark, like_a_cluster, configure, chance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    sets = {}
    for i in range(400):
        original = {
            "common",
            *(f"e{element}" for element in chance.sample(range(60), 8)),
        }
        sets |= {f"a{i}": original, f"b{i}": original - {max(original)} | {f"own{i}"}}
    sets |= {f"copy{i}": {"common", "e1"} for i in range(400)} | {
        "alone": {"unheard of"}
    }
    df = make_df(
        spark,
        [(name, sorted(elements)) for name, elements in sets.items()],
        "name string, e array<string>",
    )
    result = {
        name: (neighbour, similarity)
        for name, neighbour, similarity in tuples(find_nearest_sets(df))
    }
    assert result.keys() == sets.keys()
    assert result.pop("alone") == (None, None)
    for name, (neighbour, similarity) in result.items():
        assert neighbour != name
        assert similarity == len(sets[name] & sets[neighbour]) / len(
            sets[name] | sets[neighbour]
        )
        assert similarity >= (1 if name.startswith("copy") else 0.8)


def test_nearest_sets_exclude_self_matches(spark):
    assert tuples(
        find_nearest_sets(
            make_df(spark, [("a", ["x"])], "name string, e array<string>")
        )
    ) == [("a", None, None)]


def test_conjugate_gradient_raises_on_non_convergence():
    asymmetric_matrix = np.array([[1.0, 9.0], [-9.0, 1.0]])
    with pytest.raises(ArithmeticError):
        fixed_effects._conjugate_gradient(
            asymmetric_matrix.dot, np.array([1.0, 2.0]), np.ones(2)
        )


def test_extra_periods_do_not_add_spark_jobs(spark):
    def count_jobs(n_extra: int) -> int:
        rows = [
            (unit, month, float(unit * month % 7))
            for unit in range(3 + n_extra)
            for month in (0, unit, unit + 1)
        ]
        with executed_plans(spark) as plans:
            fixed_effects.estimate_period_effects(
                make_df(spark, rows, "u int, month int, v double"), ["u"], "month", "v"
            )
        return len(plans)

    assert count_jobs(400) == count_jobs(0) > 0


def test_period_effects_match_least_squares(spark, chance):
    connected = [
        (unit, unit // 3 + chance.randrange(3), chance.gauss(unit, 1))
        for unit in range(30)
        for _ in range(9)
    ]
    disconnected = [(99, 50, 1.0), (99, 51, 2.0)]
    periods = sorted({period for _, period, _ in connected})
    design = [
        [unit == u for u in range(30)] + [period == p for p in periods]
        for unit, period, _ in connected
    ]
    fitted = np.linalg.lstsq(
        np.array(design, float), [value for *_, value in connected]
    )[0][30:]
    row_counts = Counter(period for _, period, _ in connected + disconnected)
    baseline = fitted[periods.index(max(periods, key=row_counts.get))]
    effects = defaultdict(
        lambda: None,
        {p: pytest.approx(e - baseline, abs=1e-9) for p, e in zip(periods, fitted)},
    )
    df = make_df(spark, connected + disconnected, "u int, month int, v double")
    result = fixed_effects.estimate_period_effects(df, ["u"], "month", "v")
    assert sorted(tuples(result)) == [
        (period, count, effects[period]) for period, count in sorted(row_counts.items())
    ]
