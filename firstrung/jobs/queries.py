"""Batch jobs exposed as named queries.

Each query reads its input tables from ``data_dir``, writes its outputs and returns the persisted data.
Pass ``root`` to use a persistent workspace; otherwise a new one is created in the shared folder.
"""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstrung.functions.dates import (
    current_timestamp_string,
    month_number_to_string,
    date_to_month_number,
)
from firstrung.jobs import analysis, cleaning, ingest
from firstrung.jobs.refresh import full_refresh
from firstrung.jobs.takedown import take_down
from firstrung.plans.cleaning.postings import clean_postings, posted_date
from firstrung.plans.ingest import history, quality
from firstrung.plans.ingest.master import ARRIVAL_ORDER, get_latest_valid_postings
from firstrung.plans.reports import over_time, published, statistics
from firstrung.plans.reports.queries import timeframe_report
from firstrung.plans.skills.queries import top_skills
from firstrung.rules import CSV_DATE_FORMATS, REPORT_DATE, CleaningRules
from firstrung.session import side_by_side
from firstrung.sources import csv_types, schemas
from firstrung.sources.csv_files import MASTER_CSV, MISSING_TOKENS, CsvOptions
from firstrung.sources.tables import read_table
from firstrung.sources.workspace import Workspace

# Maps each snapshot history run's timestamp to an exclusive upper bound on the observation timestamps
# it merges, compared as strings. An empty string matches no observations and None matches all.
HISTORY_RUNS = {
    "2025-09-01_09-00-00": "",
    "2026-01-01_09-00-00": "2026",
    "2026-06-01_09-00-00": None,
}

BACKFILL_START = date(2025, 1, 1)


def ingest_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert raw API responses into the master table and return it, archiving and logging each batch."""
    responses, seed_master = (
        read_table(spark, data_dir, name) for name in ("api_responses", "job_master")
    )
    return ingest.ingest_responses(responses, Workspace(spark, root), seed=seed_master)


def clean_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Rebuild and export the clean table used by all reports, keeping the previous version as a snapshot."""
    workspace = Workspace(spark, root)
    master = read_table(spark, data_dir, "job_master")
    clean_df = cleaning.refresh_clean_table(
        master, workspace, stamp or current_timestamp_string()
    )
    cleaning.export_clean_table(workspace)
    return clean_df


def analysis_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the seven bronze, silver and gold tables and return the exported timeframe report."""
    return analysis.analyse(
        read_table(spark, data_dir, "role_postings"), Workspace(spark, root), as_of
    )


def full_refresh_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stamp: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Ingest, clean and analyse raw API responses and return the exported timeframe report."""
    responses, seed_master = (
        read_table(spark, data_dir, name) for name in ("api_responses", "job_master")
    )
    return full_refresh(
        responses,
        Workspace(spark, root),
        stamp or current_timestamp_string(),
        as_of,
        seed=seed_master,
    )


def chart_leaderboards(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
    timeframe: str | None = None,
) -> DataFrame:
    """Return bar chart data for the top ten roles by mean salary, read from the exported report CSV."""
    workspace = Workspace(spark, root)
    analysis.export_timeframe_report(
        timeframe_report(spark, data_dir, as_of), workspace
    )
    return published.leaderboards(
        analysis.read_timeframe_report(workspace), as_of, timeframe
    )


def snapshot_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Mapping[str, str | None] = HISTORY_RUNS,
) -> DataFrame:
    """Return the clean table snapshots from successive runs, for tracking changes to postings."""
    workspace = Workspace(spark, root)
    seed_master, observations = (
        read_table(spark, data_dir, name) for name in ("job_master", "observations")
    )
    scraped_at = col("scraped_raw")
    for stamp, (start, end) in zip(runs, pairwise(["", *runs.values()])):
        # Skip completed runs: the master table may already contain data from a later run.
        if workspace.run_record(stamp).exists():
            continue
        if not workspace.master.exists():
            workspace.master.write(seed_master)
        if end != start:
            latest = get_latest_valid_postings(
                observations if end is None else observations.filter(scraped_at < end)
            )
            ingest.upsert_postings(latest.filter(scraped_at >= start), workspace)
        cleaning.refresh_clean_table(workspace.master.read(), workspace, stamp)
    return cleaning.read_clean_history(workspace).select(
        "clean_version",
        "uuid",
        "role",
        "salary_midpoint",
        "posted_date",
        "last_seen_date",
    )


def layer_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
    earlier_as_of: date = date(2026, 1, 15),
) -> DataFrame:
    """Build the layer tables twice and return row and role counts, showing that a rebuild overwrites them."""
    workspace = Workspace(spark, root)
    postings = read_table(spark, data_dir, "role_postings")
    for report_date in (earlier_as_of, as_of):
        analysis.build_layers(postings, workspace, report_date)
    return analysis.summarize_layers(spark)


def monthly_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the monthly report for trend analysis, save it as a table and export it."""
    workspace = Workspace(spark, root)
    monthly_stats = statistics.monthly_statistics(
        statistics.pay_spans(read_table(spark, data_dir, "role_postings"))
    )
    report = published.monthly_report(monthly_stats, top_skills(spark, data_dir))
    saved_report = workspace.table("monthly_report").write(report).read()
    analysis.export_monthly_report(saved_report, workspace)
    return saved_report


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
    since: date = BACKFILL_START,
) -> DataFrame:
    """Backfill each past month's report from current data, preserving saved months outside the range."""
    reports = over_time.past_reports(
        read_table(spark, data_dir, "role_postings"), since, as_of
    )
    months = [
        month_number_to_string(month)
        for month in range(date_to_month_number(since), date_to_month_number(as_of) + 1)
    ]
    months_to_replace = spark.tvf.explode(lit(months)).toDF("report_month")
    table = Workspace(spark, root).table("past_reports", key=["report_month"])
    return table.replace(
        reports.sortWithinPartitions("report_month"), withdraw=months_to_replace
    ).read()


def validate_observations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route observations to the archive or the rejects table and return each with its validation result."""
    workspace = Workspace(spark, root)
    ingest.archive_observations(read_table(spark, data_dir, "observations"), workspace)
    archived = workspace.observation_archive.read().withColumn("verdict", lit("valid"))
    return archived.unionByName(workspace.rejected_observations.read()).select(
        *ARRIVAL_ORDER, "uuid", "salary_minimum", "salary_maximum", "verdict"
    )


def upsert_master(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert observations by rewriting the master table, labelling rows as inserted, replaced or untouched."""
    seed_master, observations = (
        read_table(spark, data_dir, name) for name in ("job_master", "observations")
    )
    return ingest.rewrite_master(observations, Workspace(spark, root), seed=seed_master)


def posting_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the change history of titles, levels and salaries, since the master table keeps only the latest."""
    versions = history.version_history(read_table(spark, data_dir, "observations"))
    return Workspace(spark, root).table("posting_versions").write(versions).read()


def approx_distinct_postings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct postings per month and year by merging saved daily sketches."""
    sketches = quality.daily_sketches(read_table(spark, data_dir, "observations"))
    return quality.estimate_distinct_postings(
        Workspace(spark, root).table("daily_sketches").write(sketches).read()
    )


def import_batch_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the CSV archive into a table, quarantining malformed records in a separate table."""
    return ingest.import_files(
        read_table(spark, data_dir, "batch_files"), Workspace(spark, root)
    )


def rebuild_master_from_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the CSV archive to recover the master table, including each row's source file."""
    return ingest.replay_files(
        read_table(spark, data_dir, "batch_files"), Workspace(spark, root)
    )


def migrate_csv_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate the CSV archive to a usable master table, parsing serialized lists into arrays."""
    return ingest.restore_master(
        read_table(spark, data_dir, "batch_files"), Workspace(spark, root)
    )


def csv_ingest_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    null_tokens: tuple[str, ...] = MISSING_TOKENS,
    date_formats: tuple[str, ...] = CSV_DATE_FORMATS,
) -> DataFrame:
    """Upsert CSV files with any column order and return the master table with posted dates and source files."""
    files, seed_master = (
        read_table(spark, data_dir, name) for name in ("batch_files", "job_master")
    )
    options = CsvOptions(by_name=True, null_tokens=null_tokens)
    master = ingest.ingest_files(files, Workspace(spark, root), seed_master, options)
    posted_date_col = posted_date(CleaningRules(date_formats=date_formats))
    return master.select(
        *schemas.MASTER.names, posted_date_col.alias("posted_date"), "file_name"
    )


def infer_csv_schema(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    null_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Infer CSV column types per file and across files, save the typed records and return the types."""
    files = read_table(spark, data_dir, "batch_files")
    types = csv_types.infer_column_types(files, null_tokens)
    Workspace(spark, root).table("inferred_records").write(
        csv_types.typed_table(files, types, null_tokens)
    )
    return types


def takedown_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Purge confirmed scams from the archive, master and clean tables; count removed and remaining rows per posting."""
    workspace = Workspace(spark, root)
    if not workspace.clean.exists():
        seed_master, observations = (
            read_table(spark, data_dir, name) for name in ("job_master", "observations")
        )
        _, master = side_by_side(
            spark,
            lambda: ingest.archive_observations(observations, workspace),
            lambda: ingest.rewrite_master(observations, workspace, seed_master),
        )
        workspace.clean.write(clean_postings(master))
    return take_down(read_table(spark, data_dir, "posting_reviews"), workspace, as_of)


def export_master_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the master table to CSV and read it back as downstream consumers will see it."""
    export_dir = Workspace(spark, root).export(
        "master", read_table(spark, data_dir, "job_master"), MASTER_CSV
    )
    return MASTER_CSV.read(spark, export_dir)
