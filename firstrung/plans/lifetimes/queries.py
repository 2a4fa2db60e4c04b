"""Named queries on posting lifetimes. Each reads its input table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.lifetimes import returns, stock
from firstrung.sources.tables import read_table


def daily_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open, newly opened and closed postings per category."""
    return stock.count_daily_open_postings(read_table(spark, data_dir, "role_postings"))


def time_on_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a survival curve per category: the share of postings still open by days since posting."""
    return stock.survival_curve(read_table(spark, data_dir, "role_postings"))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's observations; a gap of more than 30 days starts a new session."""
    return returns.sessionize_observations(read_table(spark, data_dir, "observations"))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of the same ad reposted under new uuids, which reports count as separate jobs."""
    return returns.find_reposts(read_table(spark, data_dir, "job_master"))
