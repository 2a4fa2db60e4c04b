"""Materialize intermediate tables in the shared scratch directory and clean up their shuffle files.

A full-corpus step shuffles roughly as much data as the corpus holds. Once its result is in storage
that survives executor loss, its shuffle files are no longer needed and are deleted.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from firstrung.operators.lineage import passing_stages
from firstrung.session import configured, new_scratch_path

Store = Callable[[DataFrame], DataFrame]

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Rows can be megabytes each, so have the Parquet writer check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared scratch directory, and read them back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with configured(spark, _RELEASE_SHUFFLES):
        rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def temporary_tables(spark: SparkSession) -> AbstractContextManager[Store]:
    """Return a context manager that yields a function like :func:`store` and deletes its tables on exit."""
    return passing_stages(spark, store)
