"""Test that confirmed scams are deleted from saved tables and stay deleted after crashes, reruns and replays."""

from datetime import date, datetime

import pytest

from firstrung.jobs import analysis, ingest, queries, sql
from firstrung.jobs.refresh import full_refresh
from firstrung.jobs.takedown import take_down
from firstrung.operators import joins
from firstrung.sources import schemas
from firstrung.sources.tables import read_table
from tests.support import (
    SCRAPE_TIMESTAMP,
    assert_tables_equal,
    executed_plans,
    make_df,
    make_observation,
    posting,
    make_response,
    role_posting,
    run_sql,
    tuples,
)

AS_OF = date(2026, 4, 15)


def test_takedown_is_idempotent_across_crashes_reruns_and_replays(
    spark, odd_dir, workspace, stopping_at
):
    for output in ("blocked", "observation_archive", "exports/timeframe_report"):
        with stopping_at(f"{workspace.root}/{output}"):
            queries.takedown_job(spark, odd_dir, workspace.root)
        assert all(
            table.read().count()
            for table in (
                workspace.observation_archive,
                workspace.master,
                workspace.clean,
            )
        )
    expected = run_sql(sql.TAKEDOWN_JOB, odd_dir)
    assert_tables_equal(queries.takedown_job(spark, odd_dir, workspace.root), expected)

    archive_df = workspace.observation_archive.read()
    master_df = workspace.master.read()
    observations_df = read_table(spark, odd_dir, "observations")
    ingest.archive_observations(observations_df, workspace)
    ingest.rewrite_master(observations_df, workspace)
    assert_tables_equal(workspace.observation_archive.read(), archive_df)
    assert_tables_equal(workspace.master.read(), master_df)
    assert_tables_equal(queries.takedown_job(spark, odd_dir, workspace.root), expected)


def test_scam_is_removed_from_report_and_blocked_until_cleared(spark, workspace):
    def make_batch(batch_id: int):
        postings = [
            *(posting(f"fair{n}") for n in range(5)),
            posting("scam", salary_maximum=90_000),
        ]
        return make_df(spark, [make_response(batch_id, 0, postings)], schemas.RESPONSE)

    def make_reviews(*verdicts):
        rows = [
            (review_id, "scam", datetime(2026, 4, 1), verdict)
            for review_id, verdict in enumerate(verdicts)
        ]
        return make_df(spark, rows, schemas.REVIEW)

    full_refresh(make_batch(1), workspace, SCRAPE_TIMESTAMP, AS_OF)
    assert tuples(take_down(make_reviews(False, True, None), workspace, AS_OF))[-1] == (
        "scam",
        1,
        1,
        1,
        1,
        0,
    )
    assert set(
        tuples(
            analysis.read_timeframe_report(workspace).select("avg_salary", "job_count")
        )
    ) == {(2500, 5)}
    assert spark.table("bronze.clean_jobs").count() == 5
    assert ingest.ingest_responses(make_batch(2), workspace).count() == 5
    assert tuples(workspace.batch_log.read_batch(2)) == [(2, False, 6, 5, 0, 5, [])]
    assert workspace.batch_archive.read().filter("uuid = 'scam'").isEmpty()
    take_down(make_reviews(False, True, None, False), workspace, AS_OF)
    assert ingest.ingest_responses(make_batch(3), workspace).count() == 6


@pytest.fixture
def saved_tables(spark, workspace, monkeypatch) -> list:
    """Create three tables with null, empty and duplicate UUIDs, treating every segment as large."""
    monkeypatch.setattr("firstrung.sources.archive._UNMOVED_ROWS", 1)
    uuids = ["scam", "scam", "fair", "fair", "", None]
    observations_df = make_df(
        spark, [make_observation(uuid, 1) for uuid in uuids], schemas.OBSERVATION
    )
    return [
        workspace.observation_archive.replace(observations_df),
        workspace.master.write(observations_df.select(*schemas.MASTER.names)),
        workspace.clean.write(
            make_df(spark, map(role_posting, uuids[:-1]), schemas.CLEAN)
        ),
    ]


def make_scam_reviews(spark, *uuids):
    return make_df(
        spark,
        [(n, uuid, datetime(2026, 4, 1), True) for n, uuid in enumerate(uuids)],
        schemas.REVIEW,
    )


def test_each_table_is_scanned_once_for_matches_and_once_for_rewrite(
    spark, workspace, saved_tables, monkeypatch
):
    # Run actions sequentially because threads share the job description used to look up the plans.
    monkeypatch.setattr(
        "firstrung.jobs.takedown.side_by_side",
        lambda _, *actions: [action() for action in actions],
    )
    table_paths = [table.location() for table in saved_tables]
    with executed_plans(spark) as plans:
        take_down(make_scam_reviews(spark, "scam"), workspace, AS_OF)
    assert [sum(path in plan for plan in plans) for path in table_paths] == [2, 2, 2]


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_audit_counts_null_empty_and_duplicate_uuids(
    spark, workspace, saved_tables, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    reviews_df = make_scam_reviews(
        spark, "scam", "", None, "scam", *(f"unknown{n}" for n in range(300))
    )
    versions_per_run = []
    for _ in range(2):
        audit_df = take_down(reviews_df, workspace, AS_OF).filter(
            "uuid IS NULL OR uuid NOT LIKE 'unknown%'"
        )
        assert tuples(audit_df) == [
            ("", 1, 1, 1, 1, 0),
            ("fair", None, 0, 0, 0, 6),
            ("scam", 3, 2, 2, 2, 0),
            (None, 2, 0, 0, 0, 0),
            (None, None, 0, 0, 0, 2),
        ]
        versions_per_run.append([table.versions() for table in saved_tables])
    assert versions_per_run[0] == versions_per_run[1]


def test_sorted_export_does_not_recompute_report(spark, workspace):
    uuids = ["scam", *(f"fair{n}" for n in range(5))]
    workspace.master.write(make_df(spark, map(posting, uuids), schemas.MASTER))
    workspace.clean.write(make_df(spark, map(role_posting, uuids), schemas.CLEAN))
    with executed_plans(spark) as plans:
        take_down(make_scam_reviews(spark, "scam"), workspace, AS_OF)
    (export_plan,) = (plan for plan in plans if "exports/timeframe_report" in plan)
    assert "Sort" in export_plan and "Window" not in export_plan
    report_df = analysis.read_timeframe_report(workspace).drop("timeframe")
    assert tuples(report_df) == [("Clerk", 2500, 2500, "Filing", 5)] * 3
