"""Named queries for relationships between roles. Each reads its input table from ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.operators.lineage import stage
from firstrung.plans.reports.published import (
    REPORTED_COLUMNS,
    build_report_from_clean_rows,
)
from firstrung.plans.roles import groups, moves, recovery
from firstrung.rules import REPORT_DATE
from firstrung.sources.tables import read_table


def role_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a role to its most common spelling."""
    return groups.spelling_groups(read_table(spark, data_dir, "role_postings"))


def report_by_canonical_role(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the timeframe report with spelling variants grouped under their canonical role."""
    postings = read_table(spark, data_dir, "role_postings").select(*REPORTED_COLUMNS)
    return build_report_from_clean_rows(stage(groups.respelled(postings)), as_of)


def role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roles that co-occur in multi-role titles such as "Cook/Baker"."""
    return groups.find_role_families(read_table(spark, data_dir, "role_postings"))


def similar_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's five most similar roles by skill profile."""
    return moves.nearest_roles(read_table(spark, data_dir, "role_postings"))


def career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-paid role reachable from each role through moves that require few new skills."""
    return moves.find_best_reachable_roles(read_table(spark, data_dir, "role_postings"))


def recover_rejected_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer roles for junior postings that cleaning rejects because their title cannot be parsed."""
    return recovery.recover_roles(read_table(spark, data_dir, "job_master"))
