"""Named queries on skills. Each reads its input table from ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.cleaning.postings import with_roles
from firstrung.plans.ingest.master import master_from_files
from firstrung.plans.reports.periods import timeframes
from firstrung.plans.skills import per_role, together
from firstrung.rules import REPORT_DATE
from firstrung.sources.tables import read_table


def role_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time skill mentions per role. Top skills are ranked by these counts."""
    return per_role.skill_frequencies(read_table(spark, data_dir, "role_postings"))


def role_skills_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skill mentions per role in the CSV archive, using the same lossy split as CSV-based reports."""
    return per_role.skill_frequencies(
        with_roles(master_from_files(read_table(spark, data_dir, "batch_files")))
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports' skills column: each role's five most frequent skills, comma-separated."""
    return per_role.top_skills_text(role_skill_counts(spark, data_dir))


def timeframe_top_skills(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top skills per role and timeframe, with their share of the role's postings."""
    return per_role.top_skills_by_period(
        read_table(spark, data_dir, "role_postings"), timeframes(as_of)
    )


def distinctive_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills most overrepresented in each role relative to the overall market."""
    return per_role.top_skills_by_lift(read_table(spark, data_dir, "role_postings"))


def rising_skills(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the year-on-year change in skill demand for each category."""
    return per_role.year_on_year_demand(
        read_table(spark, data_dir, "role_postings"), as_of
    )


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean pay of postings with and without each skill, per role."""
    return per_role.pay_premium(read_table(spark, data_dir, "role_postings"))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift. These are the edges of the skill graph."""
    return together.pair_lifts(read_table(spark, data_dir, "job_master"))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four skills, which are candidates for teaching together."""
    return together.find_frequent_skill_sets(read_table(spark, data_dir, "job_master"))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the skill graph. High-ranking skills are associated with many kinds of work."""
    return together.centrality(read_table(spark, data_dir, "job_master"))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the skill graph to infer fields of work from employer demand."""
    return together.cluster_skills(read_table(spark, data_dir, "job_master"))


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each posting's nearest neighbour by skill overlap, for use in recommendations."""
    return together.find_similar_postings(read_table(spark, data_dir, "job_master"))
