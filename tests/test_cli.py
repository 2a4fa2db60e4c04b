"""End-to-end CLI tests, from input files to printed output."""

import csv
import json
from datetime import date, datetime

import pytest

from firstrung.cli import main, get_named_queries
from firstrung.sources import schemas
from firstrung.sources.csv_files import MASTER_CSV
from tests.odd_tables import to_batch_csv
from tests.support import make_df, to_local_path, posting, make_response, tuples


@pytest.fixture
def run(spark, workspace, capsys):
    def run_command(*args) -> str:
        main([*map(str, args), "--root", workspace.root])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def landing(tmp_path) -> list:
    (tmp_path / "landing").mkdir()
    page = make_response(
        1, 0, [posting(f"new{n}", skills=["Health, Safety"]) for n in range(2)]
    )
    (tmp_path / "landing" / "batch-1.json").write_text(json.dumps(page))
    return ["--landing", tmp_path / "landing", "--format", "json"]


def test_refresh_from_csv_seed_populates_reports_and_sql_tables(
    spark, run, landing, tmp_path
):
    (tmp_path / "master.csv").write_text(
        to_batch_csv([posting(f"old{n}", salary_minimum=1000.0) for n in range(3)])
    )
    report_path = run(
        "refresh", *landing, "--seed", tmp_path / "master.csv", "--as-of", "2026-04-15"
    )
    (part_file,) = to_local_path(report_path).glob("*.csv")
    assert (
        'Clerk,2200,2000,"Filing, Health, Safety",5,YTD'
        in part_file.read_text().splitlines()
    )
    assert "YTD 2026" in run(
        "leaderboards", "--as-of", "2026-04-15", "--timeframe", "YTD"
    )
    assert "2026-03" in run("sql", "SELECT active_month FROM gold.monthly_output")
    assert MASTER_CSV.read(spark, run("export", "master")).count() == 5
    assert list(to_local_path(run("export", "monthly-report")).glob("*.csv"))


def test_stages_run_individually_from_restored_master(
    run, landing, workspace, tmp_path
):
    (tmp_path / "batch_1.csv").write_text(
        to_batch_csv([posting(f"old{n}", title="Cook") for n in range(5)])
    )
    run("restore", tmp_path)
    run("ingest", *landing)
    run("clean", "--stamp", "2026-04-15_09-00-00")
    assert tuples(workspace.clean.read().groupBy("role", "skills").count()) == [
        ("Clerk", ["Health, Safety"], 2),
        ("Cook", ["Filing"], 5),
    ]
    assert run("analyse", "--as-of", "2026-04-15") == run("export", "report")


def test_ingest_clean_and_takedown_with_nonstandard_csv_schema(
    spark, run, workspace, tmp_path
):
    rows = [
        posting("a", posted_raw="03/02/2026"),
        posting("b", title="N/A"),
        posting("c", title="?"),
        posting("scam"),
    ]
    records = csv.reader(to_batch_csv(rows).splitlines())
    (tmp_path / "late.csv").write_text(
        "".join(",".join(["extra", *reversed(record)]) + "\n" for record in records)
    )
    run("ingest-csv", tmp_path, "--by-name", "--usual-null-tokens", "--null-token", "?")
    run("clean", "--date-format", "dd/MM/yyyy")
    make_df(
        spark, [(1, "scam", datetime(2026, 4, 1), True)], schemas.REVIEW
    ).write.parquet(str(tmp_path / "reviews"))
    assert "scam" in run("takedown", "--reviews", tmp_path / "reviews")
    assert tuples(workspace.master.read().select("uuid", "title")) == [
        ("a", "Clerk"),
        ("b", None),
        ("c", None),
    ]
    assert tuples(workspace.clean.read().select("uuid", "posted_date")) == [
        ("a", date(2026, 2, 3))
    ]
    main(["load-csv", str(tmp_path), "--output", str(tmp_path / "loaded")])
    assert ("salary minimum", "bigint") in spark.read.parquet(
        str(tmp_path / "loaded")
    ).dtypes


def test_restore_does_not_overwrite_existing_master(run, workspace, tmp_path):
    (tmp_path / "batch_1.csv").write_text(to_batch_csv([posting()]))
    run("restore", tmp_path, "--buckets", 2)
    with pytest.raises(SystemExit, match="has a master already"):
        run("restore", tmp_path)
    assert len(workspace.master.versions()) == 1


def test_stage_exits_with_error_when_input_is_missing(run):
    with pytest.raises(SystemExit, match="Nothing has been saved"):
        run("clean")


def test_only_replaced_versions_are_listed_as_superseded(spark, run, workspace):
    tables = [
        workspace.table(name, key=["id"]) for name in ("deep/down/table", "shallow")
    ]
    superseded_paths = [table.write(spark.range(1)).location() for table in tables]
    for table in tables:
        table.write(spark.range(2)).replace(spark.range(1))
    assert run("superseded").splitlines() == superseded_paths


def test_stream_processes_available_files_and_stops(run, landing, workspace):
    run("stream", "master", *landing)
    assert tuples(workspace.live.master.read().select("uuid")) == [("new0",), ("new1",)]


def test_named_query_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "timeframe_stats",
            "--data",
            sample_dir,
            "--as-of",
            "2025-06-01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("timeframe").distinct().count()
        == 4
    )
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["query", "top_skills", "--data", sample_dir, "--as-of", "2025-06-01"])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
