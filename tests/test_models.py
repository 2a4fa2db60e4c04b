"""Tests for model quality on held-out data, label leakage, determinism and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from firstrung.models import demand, queries, suggestions
from firstrung.models.classifiers import get_latest_verdicts
from firstrung.sources import schemas
from firstrung.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    executed_plans,
    make_df,
    posting,
    role_posting,
    run_cases_concurrently,
    run_sql,
    skill_set,
    read_table_rows,
    tuples,
    write_tables,
)


def is_held_out(row: dict) -> bool:
    return row["uuid"].endswith(("0", "1", "2"))


def quality(workspace, model_name: str):
    return workspace.model_quality(model_name).read().first()


def area_under_roc(predictions: list[tuple]) -> float:
    test_rows = [
        (label, score)
        for _, label, held_out, score in predictions
        if held_out and label is not None
    ]
    labels, scores = zip(*test_rows)
    positive_ranks = pd.Series(scores).rank()[list(labels)]
    n_positive = sum(labels)
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_pay_model_halves_median_baseline_error(spark, sample_dir, workspace):
    rows = {
        (row["uuid"], row["role"]): row
        for row in read_table_rows(sample_dir, "role_postings")
    }
    train_pay = [
        row["salary_midpoint"]
        for row in rows.values()
        if row["posted_date"] < queries.PRICING_START
    ]
    _, _, pay, predicted = map(
        np.array, zip(*tuples(queries.pay_model(spark, sample_dir, workspace.root)))
    )
    assert len(pay) == len(rows) - len(train_pay)
    error = np.median(abs(pay - predicted))
    baseline = np.median(abs(pay - np.median(train_pay)))
    assert error <= 0.5 * baseline
    assert tuple(quality(workspace, "pay")) == pytest.approx(
        (len(pay), error, baseline), rel=0.02
    )
    assert workspace.model("pay").exists()


def test_category_model_meets_held_out_accuracy_threshold(spark, sample_dir, workspace):
    predictions = tuples(queries.category_fill(spark, sample_dir, workspace.root))
    master = read_table_rows(sample_dir, "job_master")
    expected_uuids = [
        row["uuid"] for row in master if row["category"] is None or is_held_out(row)
    ]
    assert [row[0] for row in predictions] == sorted(expected_uuids)
    accuracy = np.mean(
        [label == predicted for _, label, predicted in predictions if label is not None]
    )
    assert accuracy >= 0.8
    assert quality(workspace, "category").accuracy == pytest.approx(accuracy)


def test_category_model_handles_hundreds_of_classes(spark, tmp_path):
    master = [
        posting(
            f"{i}-{suffix}", category=f"Field {i}", skills=["Teamwork", f"Skill {i}"]
        )
        for i in range(600)
        for suffix in "0abcdef"
    ]
    predictions = tuples(
        queries.category_fill(spark, write_tables(tmp_path, job_master=master))
    )
    assert len(predictions) == 600 and all(
        label == predicted for _, label, predicted in predictions
    )


def test_pay_model_fits_high_paying_role_despite_annual_salary_outliers(
    spark, tmp_path
):
    base_pay = {"Clerk": 2400, "Cook": 2600, "Pilot": 12_500}
    train_date = date(2025, 6, 1)
    train = [
        role_posting(
            f"{role}{n}",
            role,
            (pay + n % 200 - 100) * (12 if n % 13 == 0 else 1),
            posted_date=train_date,
        )
        for role, pay in base_pay.items()
        for n in range(1000)
    ]
    test = [role_posting("new", role, pay) for role, pay in base_pay.items()]
    for _, _, pay, predicted in tuples(
        queries.pay_model(spark, write_tables(tmp_path, role_postings=train + test))
    ):
        assert predicted == pytest.approx(pay, rel=0.08)


@pytest.mark.parametrize(
    ("query", "name"), [(queries.pay_model, "pay"), (queries.category_fill, "category")]
)
def test_model_and_metrics_are_saved_without_training_data(
    spark, tmp_path, workspace, query, name
):
    data_dir = write_tables(
        tmp_path / "data", job_master=[posting("a0")], role_postings=[role_posting("a")]
    )
    assert query(spark, data_dir, workspace.root).count() == 1
    assert workspace.model(name).exists() and workspace.model_quality(name).exists()


def test_junior_level_model_meets_held_out_auc_threshold(spark, sample_dir, workspace):
    auc = area_under_roc(
        tuples(queries.junior_level_model(spark, sample_dir, workspace.root))
    )
    assert auc >= 0.85
    assert quality(workspace, "junior_level").area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_scam_model_meets_held_out_auc_threshold(spark, large_sample_dir, workspace):
    auc = area_under_roc(
        tuples(queries.scam_scores(spark, large_sample_dir, workspace.root))
    )
    assert auc >= 0.93
    assert quality(workspace, "scam").area_under_roc == pytest.approx(auc, abs=0.005)


def test_verdict_comes_from_latest_non_null_review(spark, odd_dir):
    statement = """
    SELECT uuid, last(is_scam ORDER BY reviewed_at, review_id) AS is_scam
    FROM posting_reviews WHERE is_scam IS NOT NULL GROUP BY uuid
    """
    assert_tables_equal(
        get_latest_verdicts(read_table(spark, odd_dir, "posting_reviews")),
        run_sql(statement, odd_dir),
    )


def test_segments_are_compact_with_exact_centroid_distances(
    spark, sample_dir, workspace
):
    skill_sets = {
        row["uuid"]: skill_set(row)
        for row in read_table_rows(sample_dir, "job_master")
        if skill_set(row)
    }
    result = tuples(queries.posting_segments(spark, sample_dir, workspace.root))
    uuids, segments, distances = map(np.array, zip(*result))
    assert list(uuids) == sorted(skill_sets)
    vocab = {
        skill: index for index, skill in enumerate(set().union(*skill_sets.values()))
    }
    vectors = np.zeros((len(uuids), len(vocab)))
    for vector, uuid in zip(vectors, uuids):
        vector[[vocab[skill] for skill in skill_sets[uuid]]] = (
            len(skill_sets[uuid]) ** -0.5
        )
    centroids = np.array([vectors[segments == i].mean(axis=0) for i in range(20)])
    sq_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_sq_distances = sq_distances[np.arange(len(uuids)), segments]
    assert distances**2 == pytest.approx(assigned_sq_distances, abs=1e-9)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_sq_distances.mean() <= 0.93 * (
        1 - (vectors.mean(axis=0) ** 2).sum()
    )
    summaries = sorted(tuples(workspace.table("segments").read()))
    assert [size for _, size, _ in summaries] == list(np.bincount(segments))
    assert [
        centroids[i, vocab[top_skills[0]]] for i, _, top_skills in summaries
    ] == pytest.approx(centroids.max(axis=1))


def test_suggestion_hit_rate_beats_popularity_baseline(spark, sample_dir, workspace):
    master = read_table_rows(sample_dir, "job_master")
    popularity = Counter(
        skill for row in master if not is_held_out(row) for skill in skill_set(row)
    )
    top_skills = sorted(popularity, key=lambda skill: (-popularity[skill], skill))
    ranks_by_uuid = defaultdict(dict)
    for uuid, rank, skill in tuples(
        queries.skill_suggestions(spark, sample_dir, workspace.root)
    ):
        ranks_by_uuid[uuid][skill] = rank
    eligible_rows = [row for row in master if len(skill_set(row)) >= 3]
    assert ranks_by_uuid.keys() == {row["uuid"] for row in eligible_rows}
    hits = []
    for row in eligible_rows:
        masked = (
            next(skill for skill in row["skills"] if skill is not None)
            if is_held_out(row)
            else None
        )
        input_skills, suggested = skill_set(row) - {masked}, ranks_by_uuid[row["uuid"]]
        assert sorted(suggested.values()) == [1, 2, 3, 4, 5]
        assert all(
            skill in popularity and skill not in input_skills for skill in suggested
        )
        if is_held_out(row):
            hits.append(
                (
                    masked in suggested,
                    masked
                    in [skill for skill in top_skills if skill not in input_skills][:5],
                )
            )
    hit_rate, baseline = np.mean(hits, axis=0)
    assert hit_rate >= 1.8 * baseline
    assert tuple(quality(workspace, "suggestions")) == pytest.approx(
        (len(hits), hit_rate, baseline)
    )


def test_suggestions_fall_back_to_popular_skills_until_exhausted(spark, tmp_path):
    master = [
        posting("a", skills=["Audit", "Filing"]),
        posting("b"),
        posting("c0", skills=["x", "y", None, "z"]),
    ]
    result = tuples(
        queries.skill_suggestions(spark, write_tables(tmp_path, job_master=master))
    )
    assert result == [("c0", 1, "Filing"), ("c0", 2, "Audit")]


def test_suggestions_sum_saved_rule_scores_in_batches(
    spark, sample_dir, workspace, monkeypatch
):
    monkeypatch.setattr(suggestions, "SKILLS_PER_BATCH", 1000, raising=False)
    with executed_plans(spark) as plans:
        result = tuples(queries.skill_suggestions(spark, sample_dir, workspace.root))
    model = {
        row.skill: row for row in workspace.table("models/suggestions").read().collect()
    }
    names = {row.popularity: skill for skill, row in model.items()}
    expected = []
    for row in (
        row
        for row in read_table_rows(sample_dir, "job_master")
        if len(skill_set(row)) >= 3
    ):
        masked = (
            next(skill for skill in row["skills"] if skill is not None)
            if is_held_out(row)
            else None
        )
        input_skills = skill_set(row) - {masked}
        scores = Counter(dict.fromkeys(range(1, len(input_skills) + 6), 0))
        for skill in input_skills & model.keys():
            scores.update(dict(model[skill].offers))
        ranked = sorted(
            (-score, skill_id)
            for skill_id, score in scores.items()
            if names[skill_id] not in input_skills
        )
        expected += [
            (row["uuid"], rank, names[skill_id])
            for rank, (_, skill_id) in enumerate(ranked[:5], 1)
        ]
    assert sorted(result) == sorted(expected)
    grouping_keys = [
        line for plan in plans for line in plan.splitlines() if line.startswith("Keys")
    ]
    assert grouping_keys and not any(
        "uuid#" in keys and "candidate#" in keys for keys in grouping_keys
    )


def test_forecast_halves_yearly_mean_baseline_error(spark, large_sample_dir, workspace):
    statement = "SELECT category, strftime(posted_date, '%Y-%m'), count(DISTINCT uuid) FROM role_postings GROUP BY ALL"
    actual = Counter(
        {row[:2]: row[2] for row in tuples(run_sql(statement, large_sample_dir))}
    )
    forecasts = tuples(queries.demand_forecast(spark, large_sample_dir, workspace.root))
    assert len(forecasts) == 3 * len({category for category, _ in actual})
    error = baseline = 0
    for category, month, count, forecast in forecasts:
        assert count == actual[category, month]
        year_total = sum(
            n
            for (cat, period), n in actual.items()
            if cat == category and "2025-02" <= period <= "2026-01"
        )
        error = error + abs(forecast - count)
        baseline = baseline + abs(year_total / 12 - count)
    assert error <= 0.5 * baseline
    assert tuple(quality(workspace, "demand")) == pytest.approx((error, baseline))


def test_forecast_uses_recent_level_with_under_a_year_of_history(spark, workspace):
    rows = [
        role_posting(f"{month}-{n}", posted_date=date(2025, month, 9))
        for month in (1, 2, 3)
        for n in range(4)
    ]
    rows += [
        role_posting("old", category="Gone", posted_date=date(2020, 1, 1)),
        role_posting("new", category="Later"),
    ]
    result = demand.forecast_demand(
        make_df(spark, rows, schemas.ROLE_POSTING),
        workspace,
        date(2025, 4, 1),
        horizon=1,
    )
    assert tuples(result) == [("Admin", "2025-04", 0, 4.0), ("Gone", "2025-04", 0, 0.0)]


@pytest.fixture(scope="module")
def changed_answers_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with a different file split, reversed rows and altered held-out labels."""
    tables = {
        name: [dict(row) for row in reversed(rows)]
        for name, rows in make_edge_case_tables().items()
    }
    for row in tables["role_postings"]:
        if row["posted_date"] >= queries.PRICING_START:
            row["salary_midpoint"] = 7
    for row in filter(is_held_out, tables["posting_reviews"]):
        row["is_scam"] = not row["is_scam"]
    return write_tables(tmp_path_factory.mktemp("changed"), parts=2, **tables)


def hide_another_skill(row: dict) -> dict:
    masked = next((skill for skill in row["skills"] or () if skill is not None), None)
    return (
        {}
        if masked is None
        else {
            "skills": [
                "Secret" if skill == masked else skill for skill in row["skills"]
            ]
        }
    )


# Per model: the prediction's key columns and an optional function that alters a held-out master row's label.
OUTPUT_SPECS = {
    "pay_model": (["uuid", "role"], None),
    "scam_scores": (["uuid"], None),
    "posting_segments": (["uuid", "segment_no"], None),
    "demand_forecast": (["category", "forecast_month"], None),
    "category_fill": (["uuid"], lambda row: {"category": row["category"] and "Other"}),
    "junior_level_model": (["uuid"], lambda row: {"position": "Manager"}),
    "skill_suggestions": (["uuid", "suggestion_rank"], hide_another_skill),
}


@pytest.fixture(scope="module")
def before_and_after(
    request, spark, odd_dir, changed_answers_dir, tmp_path_factory
) -> dict:
    """Run each model on the edge-case tables before and after altering the held-out labels."""
    base_dir = tmp_path_factory.mktemp("answers")
    master = read_table_rows(odd_dir, "job_master")

    def run_model(name: str) -> list[pa.Table]:
        key_cols, change_label = OUTPUT_SPECS[name]
        changed_dir = changed_answers_dir
        if change_label:
            changed_rows = [
                row | change_label(row) if is_held_out(row) else row
                for row in reversed(master)
            ]
            changed_dir = write_tables(
                base_dir / name, parts=2, job_master=changed_rows
            )
        results = (
            getattr(queries, name)(spark, data_dir)
            for data_dir in (odd_dir, changed_dir)
        )
        return [
            result.select(*key_cols, result.columns[-1]).toArrow() for result in results
        ]

    return run_cases_concurrently(request, run_model)


@pytest.mark.parametrize("name", OUTPUT_SPECS)
def test_edge_case_predictions_ignore_held_out_labels_and_row_order(
    before_and_after, name
):
    before, after = before_and_after[name].result()
    assert_tables_equal(after, before)
    predictions = before.columns[-1].to_pylist()
    assert predictions
    assert all(
        isinstance(value, str) or (math.isfinite(value) and value >= 0)
        for value in predictions
    )


def test_models_handle_single_training_example(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        job_master=[
            posting("a"),
            posting("b0", category=None, title=None, skills=None),
        ],
        role_postings=[
            role_posting("a", posted_date=date(2025, 1, 1)),
            role_posting("b", "Unheard Of", skills=[None]),
        ],
    )
    assert tuples(queries.category_fill(spark, data_dir)) == [("b0", None, "Admin")]
    assert tuples(queries.posting_segments(spark, data_dir)) == [("a", 0, 0.0)]
    assert tuples(queries.pay_model(spark, data_dir)) == [
        ("b", "Unheard Of", 2500, pytest.approx(2500))
    ]
