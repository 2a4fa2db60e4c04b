"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstrung.sources import schemas

# Each table is stored in the data folder as ``<name>.parquet``, which may be a file or a folder.
INPUT_TABLES = {
    "api_responses": schemas.RESPONSE,
    "observations": schemas.OBSERVATION,
    "batch_files": schemas.BATCH_FILE,
    "job_master": schemas.MASTER,
    "role_postings": schemas.ROLE_POSTING,
    "posting_reviews": schemas.REVIEW,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream the files that land at ``path``, with at most ``files_per_delivery`` per micro-batch if set."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return read_landing_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name]
    )
