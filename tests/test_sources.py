"""Tests for saved tables, CSV formats, archived batch files, the catalog and the shared directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from firstrung.session import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    shared_folder,
    side_by_side,
)
from firstrung.sources import batch_files, catalog, files, schemas
from firstrung.sources.csv_files import MASTER_CSV, TIMEFRAME_REPORT_CSV
from firstrung.sources.saved import SavedTable
from tests.odd_tables import to_batch_csv
from tests.support import (
    enumerate_strings,
    assert_tables_equal,
    make_df,
    to_local_path,
    get_physical_plan,
    posting,
    tuples,
)

MASTER_HEADER = (
    "uuid,position,title,salary minimum,salary maximum,type,employmentType,categories,updatedAt,"
    "newPostingDate,skills,scrape_date"
)
SPECIAL_CHARACTERS = "a ,\"'\\\n\r\t#\x00\ufeffé😀"


@pytest.fixture
def table(spark, tmp_path) -> SavedTable:
    return SavedTable(spark, str(tmp_path / "table"), key=["key"], max_patches=2)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "key string, value int")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_can_read_from_same_table(table, rows):
    previous_df = table.write(rows(("a", 1))).read()
    table.write(previous_df.withColumn("value", col("value") + 1))
    assert tuples(table.read()) == [("a", 2)]
    assert tuples(previous_df) == [("a", 1)]
    assert table.superseded() == [table.versions()[0].path]


@pytest.mark.parametrize("method", ["write", "replace"])
def test_failed_write_preserves_previous_version(table, rows, method):
    table.write(rows(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        getattr(table, method)(
            table.read().withColumn("value", raise_error("disk full").cast("int"))
        )
    assert tuples(table.read()) == [("a", 1)]
    assert tuples(getattr(table, method)(rows(("a", 2))).read()) == [("a", 2)]


def test_patches_upsert_and_delete_keys_and_are_compacted(spark, table, rows):
    steps = [
        (
            [("a", 1), ("a", 1), ("b", 1), ("c", 1)],
            [],
            [("a", 1), ("a", 1), ("b", 1), ("c", 1)],
        ),
        ([("a", 2)], ["b"], [("a", 2), ("c", 1)]),
        ([("b", 3), ("b", 3)], ["a", "b"], [("b", 3), ("b", 3), ("c", 1)]),
        ([("d", 4)], ["c"], [("b", 3), ("b", 3), ("d", 4)]),
        ([], [], [("b", 3), ("b", 3), ("d", 4)]),
    ]
    for upserts, deleted_keys, expected in steps:
        table.replace(
            rows(*upserts), withdraw=rows(*((key, 0) for key in deleted_keys))
        )
        assert tuples(SavedTable(spark, table.folder, key=["key"]).read()) == expected
    assert [version.kind for version in table.versions()] == [
        "full",
        "patch",
        "patch",
        "full",
        "patch",
    ]


def test_bucketed_table_read_does_not_shuffle_full_version(
    spark, like_a_cluster, table, rows
):
    SavedTable(spark, table.folder, key=["key"], buckets=4).write(
        rows(*((f"k{n:02d}", 0) for n in range(50)))
    )
    for i in range(4):
        table.replace(rows((f"k{i:02d}", 1)))
    assert [version.kind for version in table.current()] == ["full", "patch"]
    assert tuples(table.read()) == [(f"k{n:02d}", int(n < 4)) for n in range(50)]
    plan_prefix, bucket_scan_marker, _ = get_physical_plan(table.read()).partition(
        "SelectedBucketsCount: 4"
    )
    assert bucket_scan_marker
    assert "Exchange" not in plan_prefix
    assert "Sort" not in plan_prefix
    assert spark.catalog.listTables(pattern="firstrung_*") == []


def test_numbered_writes_are_idempotent(table, rows):
    table.replace(rows(("a", 1)), number=1).replace(rows(("b", 2)), number=2)
    table.replace(rows(("c", 3)), number=2).write(rows(), number=0)
    assert tuples(table.read()) == [("a", 1), ("b", 2)]


def test_register_table_updates_location_and_schema(spark, table, rows):
    for df in (rows(("a", 1)), rows(("b", 2)), rows(("c", 3)).drop("value")):
        catalog.register_table(spark, "followed", table.write(df).location(), df.schema)
        assert_tables_equal(spark.sql("SELECT * FROM followed"), df)


def test_register_table_does_not_replace_managed_table(spark, table, rows):
    rows(("theirs", 1)).write.saveAsTable("taken")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, "taken", table.write(rows(("ours", 2))).location(), rows().schema
        )
    assert tuples(spark.table("taken")) == [("theirs", 1)]


def test_report_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [None, *enumerate_strings(SPECIAL_CHARACTERS, 4)]
    report_df = make_df(
        spark, [(text, 1, 2, text, 3, text) for text in texts], schemas.TIMEFRAME_REPORT
    ).coalesce(2)
    report_dir = str(tmp_path / "report")
    TIMEFRAME_REPORT_CSV.write(report_df, report_dir)
    assert_tables_equal(TIMEFRAME_REPORT_CSV.read(spark, report_dir), report_df)


def test_master_export_matches_existing_csv_format(spark, workspace):
    row = posting(
        title=' Clerk, "West"\r\n',
        category=None,
        skills=["Children's Care", None, "a\\b"],
    )
    master_df = make_df(spark, [row], schemas.MASTER)
    export_dir = workspace.export("master", master_df.coalesce(1), MASTER_CSV)
    (part_path,) = to_local_path(export_dir).glob("*.csv")
    with part_path.open(newline="") as csv_file:
        header, record = csv.reader(csv_file)
    assert ",".join(header) == MASTER_HEADER
    assert record == ["" if value is None else str(value) for value in row.values()]
    assert_tables_equal(
        MASTER_CSV.with_lists(MASTER_CSV.read(spark, export_dir)), master_df
    )


def test_new_export_replaces_previous_export(spark, workspace):
    for uuid in "ab":
        workspace.export(
            "master", make_df(spark, [posting(uuid)], schemas.MASTER), MASTER_CSV
        )
    assert tuples(
        MASTER_CSV.read(spark, workspace.exports("master").location()).select("uuid")
    ) == [("b",)]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text(
        to_batch_csv([posting()]).replace("uuid,position", "position,uuid")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        MASTER_CSV.read(spark, str(tmp_path / "other.csv")).collect()


def test_malformed_records_are_numbered_and_quarantined(spark, tmp_path):
    # The malformed records in these files are synthetic.
    lines = [
        'a,,"x,""y""\nz",2500.0,oops,N/A, ,"",\\,5" nail,[],\r',
        "",
        "too,few",
        "b" + "," * 11,
        "c" + "," * 12,
    ]
    (tmp_path / "batch_1.csv").write_text(
        "\n".join([MASTER_HEADER, *lines, "d" + "," * 11 + '"cut\noff'])
    )
    (tmp_path / "batch_2.csv").write_text(
        MASTER_HEADER + "\n" + "e" + "," * 11 + '"' + '""' * 100_000 + '"\n'
    )
    (tmp_path / "notes.txt").write_text("not\na batch")
    records_df = batch_files.split_records(
        batch_files.read_batch_folder(spark, str(tmp_path))
    )
    assert tuples(batch_files.typed_records(records_df)) == [
        (
            "batch_1.csv",
            1,
            "a",
            None,
            'x,"y"\nz',
            2500,
            None,
            "N/A",
            " ",
            None,
            "\\",
            '5" nail',
            "[]",
            "\r",
        ),
        ("batch_1.csv", 3, "b", *[None] * 11),
        ("batch_2.csv", 1, "e", *[None] * 10, '"' * 100_000),
    ]
    malformed_df = batch_files.damaged_records(records_df).select(
        "file_name", "record_no"
    )
    assert tuples(malformed_df) == [
        ("batch_1.csv", 2),
        ("batch_1.csv", 4),
        ("batch_1.csv", 5),
    ]


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling_dir = new_scratch_path(spark, "neighbour")
    files.touch(spark, f"{sibling_dir}/kept")
    with files.temporary_folder(spark, "brief") as temp_dir:
        files.touch(spark, f"{temp_dir}/inner/file")
    assert not to_local_path(temp_dir).exists()
    assert (to_local_path(sibling_dir) / "kept").exists()


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert side_by_side(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, spark.range(3).count, lambda: 1 / 0)
