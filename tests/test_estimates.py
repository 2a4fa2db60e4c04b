"""Test approximate and iterative queries against exact, brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, when

from firstrung.jobs.queries import approx_distinct_postings
from firstrung.plans.cleaning.postings import is_junior, with_roles
from firstrung.plans.ingest.quality import find_frequent_titles
from firstrung.plans.ingest.sql import SCRAPE_TIME
from firstrung.plans.pay.queries import adjusted_pay_index
from firstrung.plans.reports.queries import approx_timeframe_stats
from firstrung.plans.reports.sql import ACTIVE_MONTHS
from firstrung.plans.roles.recovery import recover_roles
from firstrung.plans.skills import queries as skills
from firstrung.plans.skills.sql import SKILL_PAIRS
from firstrung.sources.tables import read_table
from tests.support import run_sql, skill_set, read_table_rows, tuples, write_tables

TIMEFRAME_MONTHS = {
    "YTD": ("2026-01", "2026-04"),
    "Last Month": ("2026-03", "2026-03"),
    "Last 6 Months": ("2025-11", "2026-04"),
    "Last Year": ("2025-01", "2025-12"),
}


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_approx_timeframe_stats_are_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for uuid, role, pay, month in tuples(run_sql(ACTIVE_MONTHS, data_dir)):
        for timeframe, (start_month, end_month) in TIMEFRAME_MONTHS.items():
            if start_month <= month <= end_month:
                groups[timeframe, role].append((uuid, pay))
    actual = tuples(approx_timeframe_stats(spark, data_dir))
    assert_counts_are_close(
        {row[:2]: row[4] for row in actual},
        {key: len(dict(rows)) for key, rows in groups.items()},
    )
    for timeframe, role, mean, median, _ in actual:
        salaries = np.array([pay for _, pay in groups[timeframe, role]])
        assert math.isclose(mean, salaries.mean())
        assert max((salaries < median).mean(), (salaries > median).mean()) <= 0.51


def test_approx_distinct_postings_is_accurate_with_small_sketches(
    spark, data_dir, workspace
):
    query = f"SELECT uuid, category, scraped_raw FROM observations WHERE {SCRAPE_TIME} IS NOT NULL"
    uuids_by_group = defaultdict(set)
    for uuid, category, timestamp in tuples(run_sql(query, data_dir).drop_null()):
        for period in (timestamp[:7], timestamp[:4], "all"):
            uuids_by_group[period, category].add(uuid)
            uuids_by_group[period, None].add(uuid)
    estimated = {
        row[:2]: row[2]
        for row in tuples(approx_distinct_postings(spark, data_dir, workspace.root))
    }
    assert_counts_are_close(
        estimated, {key: len(uuids) for key, uuids in uuids_by_group.items()}
    )
    assert (
        workspace.table("daily_sketches")
        .read()
        .agg(F.max(length("postings")))
        .first()[0]
        < 17_000
    )


def test_finds_frequent_titles_when_cardinality_far_exceeds_counters(spark):
    row_id = col("id")
    title = (
        when(row_id < 100, "early")
        .when(row_id % 999 == 0, "spread")
        .when(row_id % 3 == 0, "hot")
    )
    titles_df = spark.range(100_000, numPartitions=5).select(
        coalesce(title, row_id.cast("string")).alias("title")
    )
    assert tuples(find_frequent_titles(titles_df)) == tuples(
        titles_df.groupBy("title").count().filter("count >= 100")
    )


def test_pay_index_matches_least_squares_fit(spark, data_dir):
    query = """
    SELECT dense_rank() OVER (ORDER BY role, position) - 1, strftime(posted_date, '%Y-%m'), ln(salary_midpoint)
    FROM (SELECT DISTINCT * FROM role_postings WHERE salary_midpoint > 0)
    """
    job_ids, month_labels, log_pay = (
        np.array(column) for column in zip(*tuples(run_sql(query, data_dir)))
    )
    months, row_counts = np.unique(month_labels, return_counts=True)
    demeaned = np.column_stack([*(month_labels == month for month in months), log_pay])
    for column in demeaned.T:
        column -= (np.bincount(job_ids, column) / np.bincount(job_ids))[job_ids]
    effects = np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1])[0]
    expected = 100 * np.exp(effects - effects[row_counts.argmax()])
    comparable = demeaned[:, :-1].any(axis=0)
    assert tuples(adjusted_pay_index(spark, data_dir)) == [
        (month, row_count, pytest.approx(index, rel=1e-9) if is_comparable else None)
        for month, row_count, index, is_comparable in zip(
            months, row_counts, expected, comparable
        )
    ]


def load_edge_weights(data_dir: str) -> tuple[list[str], np.ndarray]:
    edges = [row[:3] for row in tuples(run_sql(SKILL_PAIRS, data_dir))]
    skill_index = {
        skill: n
        for n, skill in enumerate(
            sorted({skill for edge in edges for skill in edge[:2]})
        )
    }
    weights = np.zeros((len(skill_index), len(skill_index)))
    for src, dst, weight in edges:
        weights[skill_index[src], skill_index[dst]] = weights[
            skill_index[dst], skill_index[src]
        ] = weight
    return list(skill_index), weights


def test_skill_centrality_matches_exact_pagerank(spark, data_dir):
    names, weights = load_edge_weights(data_dir)
    exact = np.linalg.solve(
        np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(names), 0.15),
    )
    actual_names, degrees, centralities = zip(
        *sorted(tuples(skills.skill_centrality(spark, data_dir)))
    )
    assert list(actual_names) == names
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert centralities == pytest.approx(exact / len(names), rel=1e-6)


def test_skill_community_modularity_is_comparable_to_portal_categories(
    spark, large_sample_dir
):
    names, weights = load_edge_weights(large_sample_dir)
    modularity_matrix = (
        weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    ) / weights.sum()

    def compute_modularity(labels) -> float:
        label_ids = np.unique(labels, return_inverse=True)[1]
        return modularity_matrix[label_ids[:, None] == label_ids].sum()

    categories = defaultdict(Counter)
    for row in read_table_rows(large_sample_dir, "job_master"):
        for skill in skill_set(row):
            categories[skill][row["category"] or ""] += 1
    actual_names, communities, _ = zip(
        *sorted(tuples(skills.skill_communities(spark, large_sample_dir)))
    )
    assert list(actual_names) == names
    assert compute_modularity(communities) >= 0.97 * compute_modularity(
        [categories[name].most_common(1)[0][0] for name in names]
    )


def test_skill_communities_are_labelled_by_min_skill_and_ignore_row_order(
    spark, odd_dir, tmp_path
):
    result = tuples(skills.skill_communities(spark, odd_dir))
    for _, community, size in result:
        members = [skill for skill, label, _ in result if label == community]
        assert (community, size) == (min(members), len(members))
    reordered_dir = write_tables(
        tmp_path, parts=5, job_master=read_table_rows(odd_dir, "job_master")[::-1]
    )
    assert tuples(skills.skill_communities(spark, reordered_dir)) == result


def test_similar_postings_approximate_exact_jaccard_nearest_neighbours(spark, data_dir):
    skill_sets = {
        row["uuid"]: skill_set(row)
        for row in read_table_rows(data_dir, "job_master")
        if skill_set(row)
    }
    matches = {
        uuid: match for uuid, *match in tuples(skills.similar_postings(spark, data_dir))
    }
    assert matches.keys() == skill_sets.keys()
    inverted_index = defaultdict(list)
    for index, query_set in enumerate(skill_sets.values()):
        for skill in query_set:
            inverted_index[skill].append(index)
    inverted_index = {
        skill: np.array(indices) for skill, indices in inverted_index.items()
    }
    sizes = np.array([len(query_set) for query_set in skill_sets.values()])
    set_counts = Counter(skill_sets.values())

    within_tolerance = []
    for index, (uuid, query_set) in enumerate(skill_sets.items()):
        match_id, similarity = matches[uuid]
        assert match_id != uuid
        assert similarity == (
            None
            if match_id is None
            else len(query_set & skill_sets[match_id])
            / len(query_set | skill_sets[match_id])
        )
        if set_counts[query_set] > 1:
            assert similarity == 1
            continue
        overlap = np.bincount(
            np.concatenate([inverted_index[skill] for skill in query_set])
        )
        overlap[index] = 0
        candidates = np.flatnonzero(overlap >= 0.6 * len(query_set) - 1e-9)
        max_jaccard = (
            overlap[candidates]
            / (sizes[candidates] + len(query_set) - overlap[candidates])
        ).max(initial=0)
        if max_jaccard >= 0.6:
            within_tolerance.append((similarity or 0) >= 0.9 * max_jaccard)
    assert np.mean(within_tolerance) >= 0.97


def test_recovers_original_roles_for_corrupted_titles(spark, sample_dir):
    master_df = read_table(spark, sample_dir, "job_master").filter(is_junior())
    role_by_uuid = dict(
        tuples(
            with_roles(master_df).filter("role = title_clean").select("uuid", "role")
        )
    )
    role_counts = Counter(role_by_uuid.values())
    expected = {
        uuid: role
        for uuid, role in role_by_uuid.items()
        if role_counts[role] >= 15 and uuid[-1] in "0123"
    }
    # The corruption is synthetic: append a salary to some titles and replace others with non-Latin text.
    corrupted = when(
        col("uuid").rlike("[01]$"), concat("title", lit(", from $2800"))
    ).otherwise("职位")
    test_df = master_df.withColumn(
        "title",
        when(col("uuid").isin(list(expected)), corrupted).otherwise(col("title")),
    )
    correct_by_method = defaultdict(list)
    for uuid, _, role, method, _ in tuples(recover_roles(test_df)):
        if uuid in expected:
            correct_by_method[method].append(role == expected[uuid])
    assert sum(map(len, correct_by_method.values())) == len(expected)
    assert np.mean(correct_by_method["title"]) >= 0.95
    assert np.mean(correct_by_method["skills"]) >= 0.6


def test_recovered_roles_mostly_match_editor_labels(spark, large_sample_dir):
    reviews = read_table_rows(large_sample_dir, "role_reviews")
    reviews.sort(key=lambda row: (row["reviewed_at"], row["review_id"]))
    labels = {
        row["uuid"]: row["role"].strip().lower() for row in reviews if row["role"]
    }
    master_df = read_table(spark, large_sample_dir, "job_master")
    # Editors also assign roles that no title produces or that are too rare to be recovery candidates.
    roles_df = (
        with_roles(master_df.filter(is_junior())).select("uuid", "role").distinct()
    )
    known_roles = {
        role.lower()
        for role, count in tuples(roles_df.groupBy("role").count())
        if count >= 5
    }
    recovered = {
        uuid: (role or "").lower()
        for uuid, _, role, _, _ in tuples(recover_roles(master_df))
    }
    matches = [
        role == labels[uuid]
        for uuid, role in recovered.items()
        if labels.get(uuid) in known_roles
    ]
    assert len(matches) > 200 and np.mean(matches) >= 0.8
