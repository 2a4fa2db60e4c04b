"""Named streaming queries for the live tables.

Each query streams an input table from ``data_dir``, processes all available data and returns the
persisted result. A later call with the same ``root`` resumes and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.reports.queries import timeframe_report
from firstrung.rules import REPORT_DATE
from firstrung.sources.tables import read_table, stream_table
from firstrung.sources.workspace import Workspace
from firstrung.streaming import figures, postings


def stream_ingest_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the master table from the API response stream alone, regardless of batch arrival order."""
    responses = stream_table(spark, data_dir, "api_responses")
    return (
        postings.live_master(responses, Workspace(spark, root))
        .catch_up()
        .drop("page", "place")
    )


def stream_clean_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the clean table incrementally, per posting, as observations arrive."""
    observations = stream_table(spark, data_dir, "observations")
    master = read_table(spark, data_dir, "job_master")
    return postings.live_clean_table(
        observations, master, Workspace(spark, root)
    ).catch_up()


def stream_monthly_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Republish the monthly report after each micro-batch from incrementally updated counts."""
    observations = stream_table(spark, data_dir, "observations")
    master = read_table(spark, data_dir, "job_master")
    return figures.live_monthly_report(
        observations, master, Workspace(spark, root)
    ).catch_up()


def stream_new_postings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the earliest observation of each posting that is not in the stored master table."""
    observations = stream_table(spark, data_dir, "observations")
    master = read_table(spark, data_dir, "job_master")
    return postings.live_new_postings(
        observations, master, Workspace(spark, root)
    ).catch_up()


def stream_pay_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return postings whose monthly pay changed, with the first, latest, minimum and maximum values."""
    observations = stream_table(spark, data_dir, "observations")
    return postings.live_pay_changes(observations, Workspace(spark, root)).catch_up()


def stream_pay_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return a log of offers at least 25% above the role's median pay over the last six months."""
    observations = stream_table(spark, data_dir, "observations")
    report = timeframe_report(spark, data_dir, as_of)
    return postings.live_pay_alerts(
        observations, report, Workspace(spark, root)
    ).catch_up()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count observations, postings and junior postings per category and scrape day."""
    observations = stream_table(spark, data_dir, "observations")
    return figures.live_daily_activity(observations, Workspace(spark, root)).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the portal's API success rate and failure counts over seven-day sliding windows."""
    responses = stream_table(spark, data_dir, "api_responses")
    return figures.live_fetch_health(responses, Workspace(spark, root)).catch_up()
