"""Test that streams converge to the batch result regardless of micro-batch boundaries, replays or crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from firstrung.sources import schemas
from firstrung.sources.tables import INPUT_TABLES, read_landing_stream
from firstrung.streaming import figures, postings, queries, sql
from firstrung.streaming.deliveries import LiveTable, deduplicate_stream
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    crashes,
    make_df,
    to_local_path,
    make_observation,
    posting,
    make_response,
    run_cases_concurrently,
    run_sql,
    tuples,
    write_tables,
)

# Each stream's source table and the last output it writes, where the crash is injected.
STREAMS = {
    "stream_ingest_job": ("api_responses", "live/master"),
    "stream_fetch_health": ("api_responses", "live/fetch_health"),
    "stream_clean_table": ("observations", "live/clean"),
    "stream_monthly_report": ("observations", "live/report_rows"),
    "stream_new_postings": ("observations", "live/newcomers"),
    "stream_pay_changes": ("observations", "live/pay_changes"),
    "stream_pay_alerts": ("observations", "live/pay_alerts"),
    "stream_daily_activity": ("observations", "live/daily_activity"),
}


def write_delivery(output_dir: Path, rows: list[dict], schema) -> None:
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        output_dir / f"delivery-{len(list(output_dir.iterdir()))}.parquet",
    )


@pytest.fixture(scope="module")
def after_mishaps(request, spark, tmp_path_factory) -> dict:
    """Return each stream's result on the edge-case tables after three overlapping input files and a crash."""

    def run_stream(name: str) -> DataFrame:
        source, last_output = STREAMS[name]
        tables = make_edge_case_tables()
        workspace_root = f"file:{base_dir / name / 'workspace'}"
        rows = tables.pop(source)
        data_dir = write_tables(base_dir / name / "data", **tables)
        # Keep a batch's response pages together; observations are also split within each batch.
        splits = [
            [row for row in rows if (row["batch_id"] // 3 + row.get("seq", 0)) % 3 == i]
            for i in range(3)
        ]

        def ingest_rows(new_rows: list[dict]) -> DataFrame:
            write_delivery(
                Path(data_dir, f"{source}.parquet"), new_rows, INPUT_TABLES[source]
            )
            return getattr(queries, name)(spark, data_dir, workspace_root)

        ingest_rows(splits[2])
        with crash_at(f"{workspace_root}/{last_output}"):
            ingest_rows(splits[0] + splits[2])
        return ingest_rows(splits[1] + splits[2])

    base_dir = tmp_path_factory.mktemp("streams")
    with crashes() as crash_at:
        return run_cases_concurrently(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_result_after_late_rows_duplicates_and_crash(
    after_mishaps, odd_dir, name
):
    assert_tables_equal(
        after_mishaps[name].result(), run_sql(getattr(sql, name.upper()), odd_dir)
    )


def test_stale_observation_does_not_restore_deleted_posting(spark, workspace, tmp_path):
    master_df = make_df(
        spark, [posting("a", title="Cook/Clerk"), posting("b")], schemas.MASTER
    )
    steps = [
        (make_observation("a", 2, title="Baker"), [("a", "Baker"), ("b", "Clerk")]),
        (make_observation("a", 5, position="Manager"), [("b", "Clerk")]),
        (make_observation("a", 3), [("b", "Clerk")]),
    ]
    for row, expected in steps:
        write_delivery(
            tmp_path / "landing",
            [row, make_observation("b", 9, salary_maximum=None)],
            schemas.OBSERVATION,
        )
        stream = read_landing_stream(
            spark, str(tmp_path / "landing"), schemas.OBSERVATION
        )
        clean_df = postings.live_clean_table(stream, master_df, workspace).catch_up()
        assert tuples(clean_df.select("uuid", "role")) == expected


def test_alerts_match_sql_when_medians_are_too_large_to_broadcast(
    spark, odd_dir, workspace, like_a_cluster
):
    assert_tables_equal(
        queries.stream_pay_alerts(spark, odd_dir, workspace.root),
        run_sql(sql.STREAM_PAY_ALERTS, odd_dir),
    )
    checkpoint_dir = to_local_path(workspace.root) / "live" / "pay_alerts" / "_stream"
    assert (checkpoint_dir / "commits").exists() and not (
        checkpoint_dir / "state"
    ).exists()


def test_single_posting_update_writes_only_affected_roles(spark, workspace, tmp_path):
    master_rows = [
        posting(f"{role}{n}", title=role)
        for role in ("Baker", "Clerk", "Cook")
        for n in range(5)
    ]
    write_delivery(
        tmp_path / "landing",
        [make_observation("Cook0", 1, title="Clerk")],
        schemas.OBSERVATION,
    )
    stream = read_landing_stream(spark, str(tmp_path / "landing"), schemas.OBSERVATION)
    report_df = figures.live_monthly_report(
        stream, make_df(spark, master_rows, schemas.MASTER), workspace
    ).catch_up()
    assert tuples(report_df.select("role", "job_count")) == [("Baker", 5), ("Clerk", 6)]
    for name in ("report_pay", "report_skills", "monthly_report"):
        written_df = spark.read.parquet(workspace.live.table(name).versions()[-1].path)
        assert tuples(written_df.select("role").distinct()) == [("Clerk",), ("Cook",)]


def test_replayed_batch_is_archived_and_logged_once(spark, workspace, tmp_path):
    late_batch = [make_response(1, 0, [posting("a", title="old")])]
    for rows in (
        [make_response(2, 0, [posting("a", title="new")])],
        late_batch,
        [make_response(3, 0, status=500), *late_batch],
    ):
        write_delivery(tmp_path / "landing", rows, schemas.RESPONSE)
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), schemas.RESPONSE, files_per_delivery=1
    )
    live_table = postings.live_master(stream, workspace)
    assert tuples(live_table.catch_up().select("uuid", "title", "batch_id")) == [
        ("a", "new", 2)
    ]
    assert len(live_table.table.versions()) == 3
    assert tuples(workspace.live.batch_archive.read().select("batch_id", "title")) == [
        (1, "old"),
        (2, "new"),
    ]
    assert tuples(workspace.live.batch_log.read()) == [
        (1, False, 1, 1),
        (2, False, 1, 1),
        (3, True, 0, 0),
    ]


def test_running_stream_deduplicates_across_micro_batches(spark, workspace, tmp_path):
    schema = schemas.record(name=schemas.TEXT)
    received_batches = []
    (tmp_path / "landing").mkdir()
    stream = deduplicate_stream(
        read_landing_stream(spark, str(tmp_path / "landing"), schema)
    )
    live_table = LiveTable(
        workspace.table("names", schema),
        stream,
        lambda df, batch_id: received_batches.append(tuples(df)),
    )
    assert live_table.catch_up().isEmpty()
    query = live_table.start(every="100 milliseconds")
    try:
        for names in (["a", "a", None], ["a", "b"], [None, "b"]):
            write_delivery(
                tmp_path / "staging", [{"name": name} for name in names], schema
            )
            latest_file = max((tmp_path / "staging").iterdir())
            (tmp_path / "landing" / latest_file.name).hardlink_to(latest_file)
            query.processAllAvailable()
    finally:
        query.stop()
    assert received_batches == [[("a",), (None,)], [("b",)], []]
