"""Named queries on the feed and the master table. Each reads its input tables from ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.operators.lineage import checkpoint
from firstrung.plans.ingest import history, master, pages, quality
from firstrung.sources.tables import read_table

AUDIT_DATES = (date(2025, 10, 1), date(2026, 1, 1), date(2026, 4, 1))


def gate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each fetched page, to explain which postings a batch produced."""
    return pages.page_outcomes(read_table(spark, data_dir, "api_responses"))


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per posting on an accepted page, before validation."""
    return pages.accepted_postings(
        pages.decode_pages(read_table(spark, data_dir, "api_responses"))
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's fetched, valid and new posting counts and the resulting master table size."""
    decoded_pages = pages.decode_pages(read_table(spark, data_dir, "api_responses"))
    run_log_input = checkpoint(
        decoded_pages.select(
            "batch_id", "outcome", "place", "uuid", "salary_minimum", "salary_maximum"
        )
    )
    return master.build_run_log(
        run_log_input, read_table(spark, data_dir, "job_master")
    ).drop("added_uuids")


def master_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = AUDIT_DATES
) -> DataFrame:
    """Return snapshots of the master table as of each cutoff date, for auditing past reports."""
    observations = read_table(spark, data_dir, "observations")
    return history.master_snapshots(
        read_table(spark, data_dir, "job_master"), observations, cutoffs
    )


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types by month to detect schema drift in the portal's responses."""
    return quality.profile_json_fields(read_table(spark, data_dir, "api_responses"))


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly data quality metrics for each feed column to detect broken fields."""
    return quality.profile_columns(read_table(spark, data_dir, "observations"))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that account for at least 0.1% of observations, a sign of promotion or spam."""
    return quality.find_frequent_titles(read_table(spark, data_dir, "observations"))
