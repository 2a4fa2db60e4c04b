"""Tests for ingesting CSV files with arbitrary schemas. All files and malformed records are synthetic."""

import ast
import csv
import io
from datetime import date

import pytest

from firstrung.jobs import ingest, queries
from firstrung.plans.ingest.sql import master_from_files_sql
from firstrung.sources import schemas
from firstrung.sources.csv_files import MASTER_CSV, MISSING_TOKENS, CsvOptions
from tests.odd_tables import to_batch_csv
from tests.support import (
    assert_tables_equal,
    make_df,
    posting,
    run_sql,
    read_table_rows,
    tuples,
    write_tables,
)


def select_csv_columns(text: str, indices: list[int]) -> str:
    buffer = io.StringIO()
    records = (
        [record[index] for index in indices] for record in csv.reader(io.StringIO(text))
    )
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue()


def to_batch_file_rows(*contents: str) -> list[dict]:
    return [
        {"file_name": f"{number}.csv", "content": content}
        for number, content in enumerate(contents, 1)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_csv_upsert_matches_sql_and_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {row["uuid"]: row for row in read_table_rows(data_dir, "job_master")}
    for row in run_sql(master_from_files_sql(MISSING_TOKENS), data_dir).to_pylist():
        expected[row["uuid"]] = row | {
            name: ast.literal_eval(row[name] or "None")
            for name in MASTER_CSV.list_columns
        }
    schema = schemas.record(*schemas.MASTER, file_name=schemas.TEXT)
    assert_tables_equal(
        queries.csv_ingest_job(spark, data_dir).drop("posted_date"),
        make_df(spark, expected.values(), schema),
    )


def test_csv_ingest_uses_per_file_headers_and_is_idempotent(spark, workspace, tmp_path):
    csv_text = to_batch_csv(
        [posting("a", title='x,"y"', posted_raw="03/02/2026"), posting("NA")]
    )
    files = to_batch_file_rows(
        select_csv_columns(csv_text, list(range(11, -1, -1))),
        'salary maximum,"uuid",Title,uuid,salary minimum,newPostingDate,type\n'
        '9,b,ignored,z,1,2026/02/04,"N/A"\n9,c,short',
        "uuid,salary minimum,salary maximum,skills\nstored,1,2,Excel\nb,5,5,[]\n",
    )
    existing_rows = [
        posting("a"),
        posting("stored", title="N/A", posted_raw="31/12/2025"),
    ]
    data_dir = write_tables(
        tmp_path / "data", batch_files=files, job_master=existing_rows
    )
    for _ in range(2):
        master_df = queries.csv_ingest_job(spark, data_dir, workspace.root)
        assert tuples(
            master_df.select(
                "uuid", "title", "salary_type", "skills", "posted_date", "file_name"
            )
        ) == [
            ("a", 'x,"y"', "Monthly", ["Filing"], date(2026, 2, 3), "1.csv"),
            ("b", None, None, None, date(2026, 2, 4), "2.csv"),
            ("stored", "N/A", "Monthly", ["Filing"], date(2025, 12, 31), None),
        ]
        assert tuples(workspace.rejected_records.read().drop("record")) == [
            ("1.csv", 2, "no_uuid"),
            ("2.csv", 2, "damaged"),
            ("3.csv", 1, "malformed_list"),
            ("3.csv", 2, "fixed_salary"),
        ]


def test_migration_rejects_malformed_lists_and_keeps_earlier_row(spark, workspace):
    malformed = ("Excel, Filing", "['a', 'b", "Nonesuch")
    rows = [
        posting("a", title="N/A"),
        *(posting("a", skills=text) for text in malformed),
    ]
    master_df = ingest.restore_master(
        make_df(spark, to_batch_file_rows(to_batch_csv(rows)), schemas.BATCH_FILE),
        workspace,
    )
    assert_tables_equal(master_df, make_df(spark, rows[:1], schemas.MASTER))
    rejected = [record for *_, record in tuples(workspace.rejected_records.read())]
    assert rejected == to_batch_csv(rows).splitlines()[2:]


def test_master_csv_header_matching_and_null_tokens_are_opt_in(spark, tmp_path):
    text = to_batch_csv([posting(title="N/A")])
    (tmp_path / "usual.csv").write_text(text)
    (tmp_path / "other.csv").write_text(
        select_csv_columns(text, [4, 2, 0, 1]).replace("position", "remark")
    )
    default_df = MASTER_CSV.read(spark, str(tmp_path / "usual.csv"))
    by_name_df = MASTER_CSV.read(
        spark, str(tmp_path / "other.csv"), CsvOptions(True, MISSING_TOKENS)
    )
    assert default_df.first().title == "N/A"
    assert (
        tuples(by_name_df) == [("a", None, None, None, 3000, *[None] * 7)]
        and by_name_df.dtypes == default_df.dtypes
    )


def test_schema_inference_picks_first_type_matching_all_values(spark, tmp_path):
    cases = {
        ("TRUE", '"false"', "NA"): "boolean",
        ("+007", "-9223372036854775808"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("2500.0", "-.5e+3", "7."): "double",
        ("2024-02-29", '""'): "date",
        ("2025-02-29",): "string",
        ("2025-02-01 ",): "string",
        (" 1",): "string",
        ("١",): "string",
        ("1", "true"): "string",
        ("Infinity",): "string",
        ("null", "nan"): None,
    }
    files = to_batch_file_rows(
        *("\n".join([f"c{index}", *values]) for index, values in enumerate(cases))
    )
    actual = queries.infer_csv_schema(
        spark, write_tables(tmp_path, batch_files=files)
    ).collect()
    expected = {f"c{index}": dtype for index, dtype in enumerate(cases.values())}
    assert {row.column_name: row.inferred_type for row in actual} == expected


def test_conflicting_file_schemas_are_reported_and_merged(spark, workspace, tmp_path):
    malformed_csv = 'pay,day\n1,2026-01-02\n,N/A\nshort\n2,"open'
    files = to_batch_file_rows(
        malformed_csv, '"day",pay,Pay,,pay\n,2.5,x,true,3\n', "pay\n", "", "\n"
    )
    schema_df = queries.infer_csv_schema(
        spark, write_tables(tmp_path / "data", batch_files=files), workspace.root
    )
    assert tuples(schema_df) == [
        ("1.csv", 1, "pay", 1, 1, "bigint", "double"),
        ("1.csv", 2, "day", 1, 1, "date", "date"),
        ("2.csv", 1, "day", 0, 1, None, "date"),
        ("2.csv", 2, "pay", 1, 0, "double", "double"),
        ("2.csv", 3, "Pay", 1, 0, "string", "string"),
        ("2.csv", 4, "", 1, 0, "boolean", "boolean"),
        ("2.csv", 5, "pay", 1, 0, "bigint", "double"),
        ("3.csv", 1, "pay", 0, 0, None, "double"),
    ]
    records_df = workspace.table("inferred_records").read()
    assert records_df.columns == ["file_name", "record_no", "day", "pay", "Pay_", "_"]
    assert tuples(records_df) == [
        ("1.csv", 1, date(2026, 1, 2), 1.0, None, None),
        ("1.csv", 2, None, None, None, None),
        ("2.csv", 1, None, 2.5, "x", True),
    ]
