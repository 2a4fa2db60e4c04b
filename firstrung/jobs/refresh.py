"""End-to-end pipeline from raw API responses to the exported report."""

from datetime import date

from pyspark.sql import DataFrame

from firstrung.functions.dates import checked_stamp
from firstrung.jobs.analysis import analyse
from firstrung.jobs.cleaning import refresh_clean_table
from firstrung.jobs.ingest import ingest_responses
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.sources.workspace import Workspace


def full_refresh(
    responses: DataFrame,
    workspace: Workspace,
    stamp: str,
    as_of: date,
    seed: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run ingestion, cleaning and analysis, and return the exported timeframe report.

    Each stage reads the previous stage's persisted output. A run interrupted at any point can be
    retried with the same ``stamp`` without losing or duplicating data.
    """
    checked_stamp(stamp)
    master = ingest_responses(responses, workspace, seed)
    return analyse(
        refresh_clean_table(master, workspace, stamp, rules), workspace, as_of
    )
