"""Named queries on the distribution of pay. Each reads its input table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.pay import distributions, index, offers
from firstrung.sources.tables import read_table


def role_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 25th, 50th, 75th and 90th pay percentiles per role and level."""
    return distributions.pay_bands(read_table(spark, data_dir, "role_postings"))


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard aggregates for every combination of category, level and posting year."""
    return distributions.pay_subtotals(read_table(spark, data_dir, "role_postings"))


def employment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's breakdown by employment type, such as full time or contract, with median pay."""
    return distributions.employment_mix(read_table(spark, data_dir, "role_postings"))


def pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose pay is so far from the role's median that it is likely a data entry error."""
    return offers.find_outliers(read_table(spark, data_dir, "role_postings"))


def pay_against_recent_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each posting's pay to its role's mean over the preceding 90 days."""
    return offers.compare_to_recent_peers(read_table(spark, data_dir, "role_postings"))


def adjusted_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly pay index that controls for changes in job mix, which would confound a simple mean."""
    return index.mix_adjusted_index(read_table(spark, data_dir, "role_postings"))
