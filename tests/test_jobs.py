"""Tests for batch job outputs, idempotency and failure recovery."""

import ast
import csv
import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from firstrung.jobs import analysis, cleaning, ingest, queries, sql
from firstrung.jobs.refresh import full_refresh
from firstrung.plans.ingest.sql import MASTER_FROM_FILES
from firstrung.sources import schemas
from firstrung.sources.csv_files import CLEAN_CSV, MASTER_CSV, MONTHLY_REPORT_CSV
from firstrung.sources.workspace import Workspace
from tests.odd_tables import to_batch_csv
from tests.support import (
    assert_tables_equal,
    make_df,
    to_local_path,
    make_observation,
    posting,
    make_response,
    role_posting,
    run_sql,
    tuples,
    write_tables,
)

AS_OF = date(2026, 4, 15)
FIRST_RUN, SECOND_RUN, THIRD_RUN = (f"2026-04-{day}_09-00-00" for day in (13, 14, 15))


def test_ingest_archives_logs_and_upserts_idempotently(spark, workspace, caplog):
    rows = [
        make_response(
            1,
            0,
            [posting("a", title="early"), posting("a", title="late"), posting(None)],
        ),
        make_response(2, 0, [posting("lost")]),
        make_response(2, 1, status=503),
        make_response(3, 0),
        make_response(5, 0, [posting("stored", title="edited"), posting("b")]),
    ]
    seed_df = make_df(spark, [posting("stored"), posting("untouched")], schemas.MASTER)
    for _ in range(2):
        with caplog.at_level(logging.WARNING):
            master_df = ingest.ingest_responses(
                make_df(spark, rows, schemas.RESPONSE), workspace, seed_df
            )
        assert dict(tuples(master_df.select("uuid", "title"))) == {
            "a": "late",
            "b": "Clerk",
            "stored": "edited",
            "untouched": "Clerk",
        }
        archived_df = workspace.batch_archive.read().select("batch_id", "uuid")
        assert tuples(archived_df) == [(1, "a"), (1, "a"), (5, "b"), (5, "stored")]
        assert tuples(workspace.batch_log.read()) == [
            (1, False, 3, 2, 1, 3, ["a"]),
            (2, True, 0, 0, 0, 3, []),
            (3, False, 0, 0, 0, 3, []),
            (5, False, 2, 2, 1, 4, ["b"]),
        ]
    assert "1 batches failed" in caplog.text


def test_batch_log_is_updated_for_late_arriving_pages(spark, workspace):
    pages = [
        make_response(1, 0, [posting("a")]),
        make_response(1, 1, [posting("b"), posting("c")]),
    ]
    for landed_pages in (pages[:1], pages, pages):
        master_df = ingest.ingest_responses(
            make_df(spark, landed_pages, schemas.RESPONSE), workspace
        )
    assert tuples(workspace.batch_log.read()) == [
        (1, False, 3, 3, 3, 3, ["a", "b", "c"])
    ]
    assert master_df.count() == workspace.batch_archive.read_batch(1).count() == 3
    ingest.ingest_responses(
        make_df(spark, [*pages, make_response(1, 2, status=500)], schemas.RESPONSE),
        workspace,
    )
    assert tuples(workspace.batch_log.read()) == [
        (1, True, 0, 0, 3, 3, ["a", "b", "c"])
    ]
    assert workspace.batch_archive.read().isEmpty()


def test_ingest_creates_master_then_writes_incrementally(spark, workspace):
    for batch_id, uuids in enumerate(["abc", "cd"]):
        rows = [
            make_response(
                batch_id, 0, [posting(uuid, title=str(batch_id)) for uuid in uuids]
            )
        ]
        master_df = ingest.ingest_responses(
            make_df(spark, rows, schemas.RESPONSE), workspace
        )
    assert tuples(master_df.select("uuid", "title")) == [
        ("a", "0"),
        ("b", "0"),
        ("c", "1"),
        ("d", "1"),
    ]
    assert spark.read.parquet(workspace.master.versions()[-1].path).count() == 2


def test_merging_observations_is_idempotent(spark, workspace):
    observations_df = make_df(
        spark,
        [make_observation("a", 1), make_observation("b", 1, 1)],
        schemas.OBSERVATION,
    )
    first_df, second_df = (
        ingest.rewrite_master(observations_df, workspace) for _ in range(2)
    )
    assert_tables_equal(second_df.drop("merge_action"), first_df.drop("merge_action"))
    assert_tables_equal(workspace.master.read(), first_df.drop("merge_action"))
    assert [set(tuples(df.select("merge_action"))) for df in (first_df, second_df)] == [
        {("inserted",)},
        {("replaced",)},
    ]


def test_redelivered_batch_overwrites_its_archived_and_rejected_rows(spark, workspace):
    original = [
        make_observation("a", 1),
        make_observation(None, 1, 1),
        make_observation(None, 2),
        make_observation("c", 3),
    ]
    redelivered = [
        make_observation("b", 2),
        make_observation("c", 3, salary_minimum=3000),
    ]
    for delivery in (original, redelivered):
        ingest.archive_observations(
            make_df(spark, delivery, schemas.OBSERVATION), workspace
        )
    assert tuples(workspace.observation_archive.read().select("batch_id", "uuid")) == [
        (1, "a"),
        (2, "b"),
    ]
    rejected_df = workspace.rejected_observations.read().select("batch_id", "verdict")
    assert tuples(rejected_df) == [(1, "no_uuid"), (3, "fixed_salary")]


def test_reimporting_repaired_file_clears_its_corrupt_records(spark, workspace):
    valid_csv = to_batch_csv([posting("a"), posting("b")])
    for content, uuids, corrupt_records in (
        (valid_csv[:-40], "a", [("batch_1.csv", 2)]),
        (valid_csv, "ab", []),
    ):
        records_df = ingest.import_files(
            make_df(spark, [("batch_1.csv", content)], schemas.BATCH_FILE), workspace
        )
        assert tuples(records_df.select("uuid")) == list(zip(uuids))
        assert (
            tuples(workspace.damaged_records.read().select("file_name", "record_no"))
            == corrupt_records
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_migrated_list_columns_match_python_literal_eval(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        row
        | {
            name: ast.literal_eval(row[name] or "None")
            for name in MASTER_CSV.list_columns
        }
        for row in run_sql(MASTER_FROM_FILES, data_dir).to_pylist()
    ]
    assert_tables_equal(
        queries.migrate_csv_archive(spark, data_dir),
        make_df(spark, expected, schemas.MASTER),
    )


def test_each_cleaning_run_snapshots_previous_table_once(spark, workspace, stopping_at):
    def run_cleaning(timestamp: str, uuid: str) -> None:
        cleaning.refresh_clean_table(
            make_df(spark, [posting(uuid)], schemas.MASTER), workspace, timestamp
        )

    run_cleaning(FIRST_RUN, "a")
    run_cleaning(FIRST_RUN, "a")
    assert workspace.snapshot_stamps() == []
    with stopping_at(workspace.snapshot(SECOND_RUN).folder):
        run_cleaning(SECOND_RUN, "b")
    assert tuples(
        cleaning.read_clean_history(workspace).select("clean_version", "uuid")
    ) == [("current", "a")]
    for timestamp, uuid in ((SECOND_RUN, "b"), (SECOND_RUN, "b"), (THIRD_RUN, "c")):
        run_cleaning(timestamp, uuid)
    history_df = cleaning.read_clean_history(workspace).select("clean_version", "uuid")
    assert tuples(history_df) == [(SECOND_RUN, "a"), (THIRD_RUN, "b"), ("current", "c")]
    assert workspace.snapshot(SECOND_RUN).read().columns == schemas.CLEAN.names


def test_snapshot_history_recovers_from_failure_at_each_step(
    spark, odd_dir, workspace, stopping_at
):
    for timestamp in queries.HISTORY_RUNS:
        for output in (
            "master",
            f"snapshots/{timestamp}",
            "clean",
            f"runs/{timestamp}",
        ):
            # Every run writes the master and clean tables, so failures can only be injected there on the first run.
            if timestamp in output or not workspace.clean.exists():
                with stopping_at(f"{workspace.root}/{output}"):
                    queries.snapshot_history(spark, odd_dir, workspace.root)
    for _ in range(2):
        assert_tables_equal(
            queries.snapshot_history(spark, odd_dir, workspace.root),
            run_sql(sql.SNAPSHOT_HISTORY, odd_dir),
        )
    pinned = {
        workspace.snapshot(timestamp).pinned()
        for timestamp in workspace.snapshot_stamps()
    }
    assert len(pinned) == 2 and pinned <= set(workspace.clean.superseded()) - set(
        workspace.superseded()
    )


def test_exports_and_silver_tables_are_sorted_across_part_files(
    spark, sample_dir, workspace, like_a_cluster
):
    def read_export_sort_keys(name: str, column: str) -> list[list[int]]:
        paths = sorted(to_local_path(workspace.exports(name).location()).glob("*.csv"))
        return [
            [-int(record[column]) for record in csv.DictReader(path.open(newline="\n"))]
            for path in paths
        ]

    def read_table_sort_keys(name: str, key_fn) -> list[list]:
        paths = sorted(
            to_local_path(analysis.get_layer_table(workspace, name).location()).glob(
                "*.parquet"
            )
        )
        return [list(map(key_fn, pq.read_table(path).to_pylist())) for path in paths]

    for job in (queries.analysis_job, queries.monthly_report, queries.clean_job):
        job(spark, sample_dir, workspace.root)
    cleaning.export_clean_table(workspace, best_paid_first=True)
    for keys_per_file in (
        read_export_sort_keys("timeframe_report", "avg_salary"),
        read_export_sort_keys("monthly_report", "avg_salary"),
        read_export_sort_keys("clean", "salary_midpoint"),
        read_table_sort_keys(
            "silver.role_skills", lambda row: (row["role"], -row["freq"])
        ),
        read_table_sort_keys("silver.top5_skills", lambda row: row["role"]),
        read_table_sort_keys(
            "silver.timeframe_table", lambda row: (row["role"], row["timeframe"])
        ),
    ):
        keys = [key for file_keys in keys_per_file for key in file_keys]
        assert len(keys_per_file) > 3 and keys == sorted(keys)


def test_clean_table_and_monthly_report_are_exported_as_csv(
    spark, sample_dir, workspace
):
    clean_df = queries.clean_job(spark, sample_dir, workspace.root)
    assert_tables_equal(
        CLEAN_CSV.with_lists(
            CLEAN_CSV.read(spark, workspace.exports("clean").location())
        ),
        clean_df,
    )
    report_df = queries.monthly_report(spark, sample_dir, workspace.root)
    assert_tables_equal(
        MONTHLY_REPORT_CSV.read(spark, workspace.exports("monthly_report").location()),
        report_df,
    )


def test_layer_tables_can_be_queried_reregistered_and_overwritten(spark, workspace):
    def make_postings_df(pay_by_role: dict[str, int]):
        postings = [
            role_posting(f"{role}{n}", role, pay)
            for role, pay in pay_by_role.items()
            for n in range(5)
        ]
        return make_df(spark, postings, schemas.ROLE_POSTING).coalesce(1)

    analysis.analyse(
        make_postings_df({"Clerk": 2000, "Cook": 4000, "Baker": 3000}), workspace, AS_OF
    )
    assert spark.table("bronze.clean_jobs").dtypes[-1] == ("salary_midpoint", "double")
    (part_file,) = to_local_path(workspace.exports("timeframe_report").location()).glob(
        "*.csv"
    )
    header, *records = csv.reader(part_file.read_text().splitlines())
    assert header == [
        "role",
        "avg_salary",
        "median_salary",
        "top_5_skills",
        "job_count",
        "timeframe",
    ]
    assert [record[1] for record in records] == ["4000"] * 3 + ["3000"] * 3 + [
        "2000"
    ] * 3

    # Simulate a new session, which starts with an empty catalog.
    for namespace in analysis.NAMESPACES:
        spark.sql(f"DROP SCHEMA {namespace} CASCADE")
    reopened_workspace = Workspace(spark, workspace.root)
    analysis.register_layers(reopened_workspace)
    assert tuples(
        spark.sql("SELECT role FROM gold.monthly_output WHERE avg_salary > 3500")
    ) == [("Cook",)]
    analysis.build_layers(make_postings_df({"Welder": 5000}), reopened_workspace, AS_OF)
    for name in analysis.LAYER_TABLES:
        assert set(tuples(spark.table(name).select("role"))) == {("Welder",)}


def test_refresh_recovers_from_failure_at_each_stage_without_loss_or_duplicates(
    spark, workspace, stopping_at
):
    seed_df = make_df(
        spark, [posting(f"stored{n}") for n in range(3)], schemas.MASTER
    ).coalesce(1)
    cleaning.refresh_clean_table(seed_df, workspace, FIRST_RUN)
    page = make_response(
        1, 0, [posting(f"new{n}", salary_maximum=4000) for n in range(2)]
    )
    responses_df = make_df(spark, [page], schemas.RESPONSE)

    def run_refresh():
        return full_refresh(
            responses_df, Workspace(spark, workspace.root), SECOND_RUN, AS_OF, seed_df
        )

    for output in (
        "batch_log",
        "master",
        f"snapshots/{SECOND_RUN}",
        "clean",
        "layers/gold/monthly_output",
    ):
        with stopping_at(f"{workspace.root}/{output}"):
            run_refresh()
    assert (
        tuples(run_refresh().drop("timeframe"))
        == [("Clerk", 2700, 2500, "Filing", 5)] * 3
    )
    assert tuples(workspace.batch_log.read()) == [
        (1, False, 2, 2, 2, 5, ["new0", "new1"])
    ]
    assert workspace.batch_archive.read().count() == 2
    counts_df = cleaning.read_clean_history(workspace).groupBy("clean_version").count()
    assert tuples(counts_df) == [(SECOND_RUN, 3), ("current", 5)]


def test_backfilling_one_report_month_preserves_other_months(
    spark, workspace, tmp_path
):
    def backfill(name: str, rows: list[dict], since: date, as_of: date) -> set[tuple]:
        data_dir = write_tables(tmp_path / name, role_postings=rows)
        reports_df = queries.report_backfill(
            spark, data_dir, workspace.root, as_of, since
        )
        return set(tuples(reports_df.select("report_month", "avg_salary")))

    march, may = date(2026, 3, 1), date(2026, 5, 1)
    backfill("all", [role_posting(str(n), pay=2000) for n in range(5)], march, may)
    backfill("raised", [role_posting(str(n), pay=3000) for n in range(5)], march, march)
    assert backfill("emptied", [], may, may) == {("2026-03", 3000), ("2026-04", 2000)}
    with pytest.raises(ValueError, match="after the last"):
        backfill("reversed", [], may, march)
