"""Cleaning job: rebuild the clean table and maintain its snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from firstrung.plans.cleaning.postings import clean_postings
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.sources.csv_files import CLEAN_CSV
from firstrung.sources.workspace import Workspace

CURRENT_VERSION = "current"


def refresh_clean_table(
    master: DataFrame,
    workspace: Workspace,
    run_timestamp: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Snapshot the clean table under ``run_timestamp``, then replace it and return the new version.

    The snapshot step runs once per timestamp, even if there was no table to snapshot, so a rerun
    never archives its own output as the previous version.
    """
    workspace.snapshot(run_timestamp).take()
    workspace.clean.write(clean_postings(master, rules))
    workspace.run_record(run_timestamp).publish(lambda version: None, number=0)
    return workspace.clean.read()


def export_clean_table(workspace: Workspace, best_paid_first: bool = False) -> str:
    """Export the clean table as CSV and return the output directory. Sorting requires a shuffle."""
    clean_df = workspace.clean.read()
    if best_paid_first:
        clean_df = clean_df.orderBy(desc("salary_midpoint"), "uuid")
    return workspace.export("clean", clean_df, CLEAN_CSV)


def read_clean_history(workspace: Workspace) -> DataFrame:
    """Return the union of the clean table and all its snapshots, identified by ``clean_version``."""
    history = workspace.clean.read().select(
        lit(CURRENT_VERSION).alias("clean_version"), "*"
    )
    for timestamp in workspace.snapshot_stamps():
        history = history.union(
            workspace.snapshot(timestamp).read().select(lit(timestamp), "*")
        )
    return history
