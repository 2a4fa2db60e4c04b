"""Analysis job: build the bronze, silver and gold tables and export reports from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit

from firstrung.operators.lineage import checkpoint
from firstrung.plans.reports import periods, published, statistics
from firstrung.plans.skills.per_role import skill_frequencies, top_skills_text
from firstrung.rules import MIN_POSTINGS
from firstrung.session import side_by_side
from firstrung.sources import catalog
from firstrung.sources.csv_files import MONTHLY_REPORT_CSV, TIMEFRAME_REPORT_CSV
from firstrung.sources.saved import SavedTable
from firstrung.sources.workspace import Workspace

NAMESPACES = ("bronze", "silver", "gold")

# Catalog name and sort order of each layer table. Silver tables are sorted globally. Gold tables
# are only sorted within partitions, because their exports are sorted anyway.
LAYER_TABLES = {
    "bronze.clean_jobs": {},
    "silver.role_skills": {"role": asc, "freq": desc},
    "silver.top5_skills": {"role": asc},
    "silver.job_months": {},
    "silver.timeframe_table": {"role": asc, "timeframe": asc},
    "gold.combined_output": {"avg_salary": desc},
    "gold.monthly_output": {"avg_salary": desc},
}


def analyse(
    clean_df: DataFrame,
    workspace: Workspace,
    as_of: date,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Rebuild the layers from clean rows, export the timeframe report and return it as exported."""
    tables = build_layers(clean_df, workspace, as_of, min_postings)
    export_timeframe_report(tables["gold.combined_output"].read(), workspace)
    return read_timeframe_report(workspace)


def build_layers(
    clean_df: DataFrame,
    workspace: Workspace,
    as_of: date,
    min_postings: int = MIN_POSTINGS,
) -> dict[str, SavedTable]:
    """Replace the seven layer tables, updating the catalog only after all of them are written.

    Statistics are computed from pay spans rather than from ``silver.job_months``. That table is
    saved for analysts but never scanned here, because it is the largest.
    """
    spark = workspace.spark
    tables = _get_layer_tables(workspace)

    def save_table(name: str, df: DataFrame) -> DataFrame:
        sort_cols = [
            direction(column) for column, direction in LAYER_TABLES[name].items()
        ]
        sort_fn = df.orderBy if name.startswith("silver.") else df.sortWithinPartitions
        return tables[name].write(sort_fn(*sort_cols) if sort_cols else df).read()

    other_cols = [name for name in clean_df.columns if name != statistics.PAY_COLUMN]
    bronze = save_table(
        "bronze.clean_jobs",
        clean_df.select(*other_cols, col(statistics.PAY_COLUMN).cast("double")),
    )

    def save_skills() -> DataFrame:
        return save_table(
            "silver.top5_skills",
            top_skills_text(
                save_table("silver.role_skills", skill_frequencies(bronze))
            ),
        )

    def save_statistics() -> tuple[DataFrame, DataFrame]:
        spans = checkpoint(statistics.aggregate_spans(statistics.pay_spans(bronze)))
        timeframe_stats = statistics.period_statistics(spans, periods.timeframes(as_of))
        return save_table(
            "silver.timeframe_table", timeframe_stats
        ), statistics.monthly_statistics(spans)

    def save_reports() -> None:
        skills, (timeframe_stats, monthly_stats) = side_by_side(
            spark, save_skills, save_statistics
        )
        side_by_side(
            spark,
            lambda: save_table(
                "gold.combined_output",
                published.timeframe_report(timeframe_stats, skills, min_postings),
            ),
            lambda: save_table(
                "gold.monthly_output",
                published.monthly_report(monthly_stats, skills, min_postings),
            ),
        )

    side_by_side(
        spark,
        save_reports,
        lambda: save_table("silver.job_months", periods.with_active_months(bronze)),
    )
    _register_tables(workspace, tables)
    return tables


def register_layers(workspace: Workspace) -> None:
    """Register previously saved layer tables in the current session's catalog."""
    _register_tables(workspace, _get_layer_tables(workspace))


def summarize_layers(spark: SparkSession) -> DataFrame:
    """Return the row count and distinct role count of each layer table in the catalog."""
    # Add a placeholder row with a null role per table, so that empty tables are listed too.
    roles_df = spark.tvf.explode(lit(list(LAYER_TABLES))).select(
        "col", lit(None).cast("string")
    )
    for name in LAYER_TABLES:
        roles_df = roles_df.union(spark.table(name).select(lit(name), "role"))
    grouped = roles_df.toDF("table_name", "role").groupBy("table_name")
    return grouped.agg(
        (count("*") - 1).alias("row_count"), count_distinct("role").alias("role_count")
    )


def export_timeframe_report(report: DataFrame, workspace: Workspace) -> str:
    """Export the timeframe report as CSV, sorted by salary descending, and return the output directory."""
    return workspace.export(
        "timeframe_report", published.sort_for_export(report), TIMEFRAME_REPORT_CSV
    )


def export_monthly_report(report: DataFrame, workspace: Workspace) -> str:
    """Export the monthly report as CSV, sorted by salary descending, and return the output directory."""
    return workspace.export(
        "monthly_report", published.sort_for_export(report), MONTHLY_REPORT_CSV
    )


def read_timeframe_report(workspace: Workspace) -> DataFrame:
    """Read the current version of the exported timeframe report."""
    return TIMEFRAME_REPORT_CSV.read(
        workspace.spark, workspace.exports("timeframe_report").location()
    )


def get_layer_table(workspace: Workspace, name: str) -> SavedTable:
    """Return the saved table for a name in ``LAYER_TABLES``."""
    return workspace.table(f"layers/{name.replace('.', '/')}")


def _get_layer_tables(workspace: Workspace) -> dict[str, SavedTable]:
    return {name: get_layer_table(workspace, name) for name in LAYER_TABLES}


def _register_tables(workspace: Workspace, tables: dict[str, SavedTable]) -> None:
    for namespace in NAMESPACES:
        # Dropping a namespace deletes its directory, so table data is stored outside it.
        catalog.create_namespace(
            workspace.spark, namespace, f"{workspace.root}/namespaces/{namespace}"
        )
    for name, table in tables.items():
        catalog.register_table(
            workspace.spark, name, table.location(), table.read().schema
        )
