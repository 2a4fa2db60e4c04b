"""Named queries for salaries over time. Each reads its input tables from ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstrung.operators.lineage import checkpoint
from firstrung.plans.cleaning.postings import clean_postings
from firstrung.plans.ingest.master import get_latest_valid_postings, master_from_files
from firstrung.plans.reports import over_time, periods, published, statistics
from firstrung.rules import REPORT_DATE
from firstrung.sources.csv_files import MISSING_TOKENS, CsvOptions
from firstrung.sources.tables import read_table


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting, role and active month, the grain used to weight salary statistics."""
    month_rows = periods.with_active_months(
        read_table(spark, data_dir, "role_postings")
    )
    return month_rows.select(
        "uuid", "role", col("salary_midpoint").cast("double"), "active_month"
    )


def timeframe_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return exact, unrounded timeframe metrics, including roles below the minimum posting count."""
    spans = statistics.pay_spans(read_table(spark, data_dir, "role_postings"))
    return statistics.period_statistics(spans, periods.timeframes(as_of))


def approx_timeframe_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate timeframe metrics with sketches, for when exact computation is too slow."""
    postings = read_table(spark, data_dir, "role_postings")
    return statistics.approx_period_statistics(postings, periods.timeframes(as_of))


def timeframe_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each junior role's top skills and salary metrics per timeframe, without writing any tables."""
    return published.build_report_from_clean_rows(
        read_table(spark, data_dir, "role_postings"), as_of
    )


def report_from_batch_files(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the timeframe report from the CSV archive alone, to reconcile with CSV-based reports."""
    master = master_from_files(
        read_table(spark, data_dir, "batch_files"),
        CsvOptions(null_tokens=MISSING_TOKENS),
    )
    return published.build_report_from_clean_rows(
        checkpoint(clean_postings(master)), as_of
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of the monthly metrics that upserting the observations would change."""
    updates = get_latest_valid_postings(read_table(spark, data_dir, "observations"))
    return over_time.find_restatements(
        read_table(spark, data_dir, "job_master"), updates
    )


def role_pay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's month-over-month, year-over-year and rolling three-month salary trends."""
    return over_time.pay_trend(read_table(spark, data_dir, "role_postings"))
