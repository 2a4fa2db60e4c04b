"""Materialize intermediate results in shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from firstrung.session import new_scratch_path, shared_folder
from firstrung.sources.files import temporary_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a Parquet table.

    The write costs slightly more, but reads benefit from column pruning, and the planner sees
    the actual size, so it broadcasts the table exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_stages(
    spark: SparkSession, write: Callable[[DataFrame, str], DataFrame] = stage
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stage` whose tables, such as a loop's intermediate results, are deleted on exit."""
    with temporary_folder(spark, "passes") as folder:
        counter = count()
        yield lambda rows: write(rows, f"{folder}/{next(counter)}")
