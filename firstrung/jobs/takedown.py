"""Purge moderator-confirmed scam postings from the saved tables and block their re-ingestion."""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from firstrung.jobs import analysis
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, passing_stages, stage
from firstrung.plans.ingest.reviews import deciding_reviews
from firstrung.plans.reports.published import build_report_from_clean_rows
from firstrung.session import side_by_side
from firstrung.sources.archive import Archive
from firstrung.sources.saved import SavedTable
from firstrung.sources.workspace import Workspace

REMOVED_COUNT_COLUMNS = ("archive_removed", "master_removed", "clean_removed")


def take_down(reviews: DataFrame, workspace: Workspace, as_of: date) -> DataFrame:
    """Block and delete postings whose latest conclusive review marks a scam, then republish the report.

    Returns every uuid in the blocklist or master table with its ``blocking_review_id``, removed row
    counts and ``rows_left``. Pass the full review history: a posting that ``reviews`` no longer
    blocks may be re-ingested the next time it is observed.

    The blocklist and its counts are saved before any deletion. Subsequent merges exclude those
    uuids, and an interrupted run can be completed by rerunning it. Historical snapshots are left
    unchanged, and superseded table versions retain the rows until they are expired.
    """
    spark = workspace.spark
    tables = _get_tables_to_purge(workspace)
    scam_reviews = deciding_reviews(reviews).filter("is_scam")
    scams = stage(
        scam_reviews.select("uuid", col("review_id").alias("blocking_review_id"))
    )
    uuids = scams.select("uuid")
    with passing_stages(spark) as materialize:
        # Scan each table once and reuse the candidates for both counting and deletion.
        candidates = side_by_side(
            spark, *(partial(materialize, table.suspects(uuids)) for table in tables)
        )
        blocklist_with_counts = _build_blocklist_with_counts(
            scams, _union_labelled_rows(candidates, tables.values()), workspace
        )
        blocklist = workspace.blocked.write(blocklist_with_counts).read()
        side_by_side(
            spark,
            *(
                partial(table.remove, uuids, candidate_df)
                for table, candidate_df in zip(tables, candidates)
            )
        )
    _republish_report(workspace, as_of)
    remaining = (
        _union_labelled_rows((table.read() for table in tables), tables.values())
        .groupBy("uuid")
        .agg(
            count("*").alias("rows_left"),
            bool_or(col("counted_as") == "master_removed").alias("stored"),
        )
    )
    summary = blocklist.join(remaining, "uuid", "full").filter(
        col("stored") | col("blocking_review_id").isNotNull()
    )
    return summary.drop("stored").fillna(0, [*REMOVED_COUNT_COLUMNS, "rows_left"])


def _get_tables_to_purge(workspace: Workspace) -> dict[Archive | SavedTable, str]:
    """Map the master table and any other existing posting tables to their removal count columns."""
    optional_tables = {
        workspace.observation_archive: "archive_removed",
        workspace.batch_archive: "archive_removed",
        workspace.clean: "clean_removed",
    }
    return {workspace.master: "master_removed"} | {
        table: column for table, column in optional_tables.items() if table.exists()
    }


def _union_labelled_rows(dfs: Iterable[DataFrame], labels: Iterable[str]) -> DataFrame:
    labelled = (
        df.select("uuid", lit(label).alias("counted_as"))
        for df, label in zip(dfs, labels)
    )
    return reduce(DataFrame.union, labelled)


def _build_blocklist_with_counts(
    scams: DataFrame, candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add removal counts to each scam. Already blocked uuids keep theirs, as their rows may have been deleted."""
    rows_to_delete = lookup_join(
        workspace.without_blocked(candidates), scams, ["uuid"], "left_semi"
    )
    counts = rows_to_delete.groupBy("uuid").agg(
        *(
            count_if(col("counted_as") == name).alias(name)
            for name in REMOVED_COUNT_COLUMNS
        )
    )
    if workspace.blocked.exists():
        counts = counts.union(
            workspace.blocked.read().select("uuid", *REMOVED_COUNT_COLUMNS)
        )
    return scams.join(counts, "uuid", "left").fillna(0, list(REMOVED_COUNT_COLUMNS))


def _republish_report(workspace: Workspace, as_of: date) -> None:
    """Re-export the report and rebuild the layer tables if present, since they hold copies of the clean rows."""
    if not workspace.clean.exists():
        return
    if analysis.get_layer_table(workspace, "bronze.clean_jobs").exists():
        analysis.analyse(workspace.clean.read(), workspace, as_of)
    else:
        # Checkpoint because the export's sort samples its input, which would rank each role's skills twice.
        analysis.export_timeframe_report(
            checkpoint(build_report_from_clean_rows(workspace.clean.read(), as_of)),
            workspace,
        )
