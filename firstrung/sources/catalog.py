"""Spark catalog helpers for table registration and bucketed I/O, which requires catalog metadata.

All tables created here are external, so altering or dropping one does not affect its data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_text_literal(path)}")


def register_table(
    spark: SparkSession, table_name: str, path: str, schema: StructType
) -> None:
    """Register a Parquet directory as the external table ``table_name``.

    If the schema is unchanged, this is a single catalog update, so concurrent queries never find
    the table missing.
    """
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and is not an external table, so it is left as it is"
            )
        if spark.table(table_name).schema == schema:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {_text_literal(path)}")
            return
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(table_name, path, "parquet", schema)


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory with one Parquet file per hash bucket of ``key``."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read :func:`write_bucketed` output as a bucketed table, so joins on ``key`` avoid shuffling it."""
    bucket_clause = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {_text_literal(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"firstrung_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
