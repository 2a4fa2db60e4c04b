"""Named queries for the cleaning steps. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.cleaning import audits, postings
from firstrung.plans.ingest.master import get_latest_valid_postings
from firstrung.sources.tables import read_table


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip noise from each title and convert it to title case, so that equivalent titles match."""
    return postings.with_clean_title(read_table(spark, data_dir, "job_master")).select(
        "uuid", "title_clean"
    )


def extract_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the junior roles from each title, numbered by position among its slash-separated segments."""
    return postings.with_roles(read_table(spark, data_dir, "job_master")).select(
        "uuid", "piece_no", "role"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's posted and last-seen dates, and flag whether both are valid."""
    parsed = postings.with_dates(read_table(spark, data_dir, "job_master"))
    return parsed.select(
        "uuid", "posted_date", "last_seen_date", postings.has_dates().alias("usable")
    )


def junior_pay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all junior postings globally by pay, highest first."""
    return postings.rank_by_pay(read_table(spark, data_dir, "job_master"))


def clean_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings dropped by each cleaning rule, per category."""
    return audits.count_drop_reasons(read_table(spark, data_dir, "job_master"))


def rejected_title_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List title segments rejected as roles, with the number of postings a new rule could recover."""
    return audits.count_rejected_pieces(read_table(spark, data_dir, "job_master"))


def clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row-level diff of the clean table before and after the observations are applied."""
    updates = get_latest_valid_postings(read_table(spark, data_dir, "observations"))
    return audits.changes(read_table(spark, data_dir, "job_master"), updates)
