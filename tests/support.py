"""Test data builders and result comparison helpers."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstrung.sources import files
from firstrung.sources.tables import INPUT_TABLES

SCRAPE_TIMESTAMP = "2026-03-10_09-00-00"

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def posting(uuid: str | None = "a", **changes) -> dict:
    """Build a master row whose defaults pass every validation rule."""
    return {
        "uuid": uuid,
        "position": "Executive",
        "title": "Clerk",
        "salary_minimum": 2000,
        "salary_maximum": 3000,
        "salary_type": "Monthly",
        "employment_types": ["Full Time"],
        "category": "Admin",
        "updated_at": "2026-03-01T08:00:00",
        "posted_raw": "2026-03-01",
        "skills": ["Filing"],
        "scraped_raw": SCRAPE_TIMESTAMP,
        **changes,
    }


def make_observation(uuid: str | None, batch_id: int, seq: int = 0, **changes) -> dict:
    return posting(uuid, batch_id=batch_id, seq=seq, **changes)


def role_posting(uuid: str, role: str = "Clerk", pay: int = 2500, **changes) -> dict:
    return {
        "uuid": uuid,
        "role": role,
        "position": "Executive",
        "category": "Admin",
        "employment_types": ["Full Time"],
        "skills": ["Filing"],
        "salary_midpoint": pay,
        "posted_date": date(2026, 3, 1),
        "last_seen_date": date(2026, 3, 10),
        **changes,
    }


def to_api_posting(row: dict) -> dict:
    """Convert a master row to the portal's API format."""

    def to_objects(field: str, values: list | None) -> list | None:
        return None if values is None else [{field: value} for value in values]

    return {
        "uuid": row["uuid"],
        "title": row["title"],
        "positionLevels": to_objects("position", [row["position"], "Manager"]),
        "salary": {
            "minimum": row["salary_minimum"],
            "maximum": row["salary_maximum"],
            "type": {"salaryType": row["salary_type"]},
        },
        "employmentTypes": to_objects("employmentType", row["employment_types"]),
        "categories": to_objects("category", [row["category"], "Other"]),
        "skills": to_objects("skill", row["skills"]),
        "metadata": {
            "updatedAt": row["updated_at"],
            "newPostingDate": row["posted_raw"],
        },
    }


def make_response(
    batch_id: int, page: int, postings: Iterable[dict] = (), **changes
) -> dict:
    body = json.dumps({"results": [to_api_posting(row) for row in postings]})
    return {
        "batch_id": batch_id,
        "scraped_raw": SCRAPE_TIMESTAMP,
        "page": page,
        "status": 200,
        "body": body,
        **changes,
    }


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    """Return all strings of up to ``max_length`` characters from ``alphabet``."""
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a single-column function to each value and return the results in input order."""
    result: Column = column_fn(col("value"))
    indexed_df = make_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [value for _, value in sorted(tuples(indexed_df.select("place", result)))]


def write_tables(data_dir: Path, parts: int = 1, **tables: Sequence[dict]) -> str:
    """Write each input table under ``data_dir``, distributing rows round-robin across ``parts`` Parquet files."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            table = make_arrow_table(rows[part::parts], INPUT_TABLES[name])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def skill_set(row: dict) -> frozenset[str]:
    return frozenset(row["skills"] or ()) - {None}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates floating-point rounding error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [f"{value:.6g}" if isinstance(value, float) else value for value in row]
        ),
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_columns == expected_columns
    assert len(tables[0]) == len(tables[1])
    for row, expected_row in zip(*map(tuples, tables)):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def _values_equal(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else one == other
    )


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    label = f"watched {uuid.uuid4().hex}"
    spark.sparkContext.setJobDescription(label)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    latest = store.executionsList().takeRight(200)
    executions = (latest.apply(index) for index in range(latest.size()))
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == label
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a write."""


@contextmanager
def crashes() -> Iterator[Callable[[str], AbstractContextManager]]:
    """Yield ``inject_crash(directory)``, a context manager that injects a crash and asserts that it occurs.

    The crash happens after a version has been written to that directory but before it is committed.
    """
    failing_dirs, original_touch = set(), files.touch

    def touch_or_crash(spark: SparkSession, marker: str) -> None:
        if marker.rsplit("/", 2)[0] in failing_dirs:
            raise SimulatedCrash("stopped on purpose")
        original_touch(spark, marker)

    @contextmanager
    def inject_crash(directory: str) -> Iterator[None]:
        failing_dirs.add(directory)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        failing_dirs.remove(directory)

    with patch.object(files, "touch", touch_or_crash):
        yield inject_crash


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case(name)`` concurrently for every selected test that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so this is much faster than running them sequentially.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}
