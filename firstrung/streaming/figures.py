"""Streaming metrics: daily activity, fetch health and the monthly report.

All three maintain persisted counts that each micro-batch updates incrementally, so their cost scales
with the size of the batch and of the aggregates. A late row corrects the day or month it belongs to.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    date_sub,
    explode,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType

from firstrung.functions.dates import stamp_date
from firstrung.operators.lineage import checkpoint
from firstrung.plans.cleaning.postings import clean_postings, is_junior
from firstrung.plans.ingest.master import (
    ARRIVAL_ORDER,
    is_valid,
    get_latest_valid_postings,
)
from firstrung.plans.ingest.pages import HTTP_OK, HTTP_RATE_LIMITED
from firstrung.plans.reports import published, statistics
from firstrung.plans.skills.per_role import skill_frequencies, top_skills_text
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.session import side_by_side
from firstrung.sources import schemas
from firstrung.sources.saved import SavedTable
from firstrung.sources.schemas import DATE, LONG, TEXT
from firstrung.sources.workspace import Workspace
from firstrung.streaming.deliveries import (
    LiveTable,
    add_counts,
    deduplicate_stream,
    upsert_counts,
)

HEALTH_WINDOW_DAYS = 7

DAILY_ACTIVITY = schemas.record(
    scrape_day=DATE,
    category=TEXT,
    sighting_count=LONG,
    posting_count=LONG,
    junior_count=LONG,
)
FETCH_HEALTH = schemas.record(
    window_start=DATE,
    page_count=LONG,
    rate_limited_count=LONG,
    error_count=LONG,
    ok_share=DoubleType(),
)


def live_daily_activity(
    observations: DataFrame, workspace: Workspace, rules: CleaningRules = DEFAULT_RULES
) -> LiveTable:
    """Count valid observations, distinct postings and distinct junior postings per scrape day and category.

    Streaming aggregations do not support distinct counts. Each observation is therefore exploded
    into one deduplication key per metric, and each key is counted when it first arrives.
    """
    keys = ["scrape_day", "category"]
    dedup_keys = {
        "sighting_count": concat_ws("/", *ARRIVAL_ORDER),
        "posting_count": col("uuid"),
        "junior_count": when(is_junior(rules), col("uuid")),
    }
    exploded_df = (
        observations.filter(is_valid())
        .withColumn("scrape_day", stamp_date(col("scraped_raw")))
        .select(
            *keys, posexplode(array(*dedup_keys.values())).alias("count_no", "thing")
        )
        .dropna(subset=["scrape_day", "thing"])
    )
    table = workspace.live.table("daily_activity", DAILY_ACTIVITY)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        count_exprs = (
            count_if(col("count_no") == index).alias(name)
            for index, name in enumerate(dedup_keys)
        )
        add_counts(table, batch_df.groupBy(*keys).agg(*count_exprs), keys, batch_number)

    return LiveTable(table, deduplicate_stream(exploded_df), process_batch)


def live_fetch_health(
    responses: DataFrame, workspace: Workspace, days: int = HEALTH_WINDOW_DAYS
) -> LiveTable:
    """Count distinct pages, rate-limited responses and errors over windows of ``days`` days, sliding daily."""
    pages_df = responses.select(
        "batch_id", "page", "status", stamp_date(col("scraped_raw")).alias("day")
    )
    totals_table = workspace.live.table("fetch_counts")
    table = workspace.live.table("fetch_health", FETCH_HEALTH)

    def count_pages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        daily_df = add_counts(
            totals_table,
            batch_df.groupBy("day", "status").count(),
            ["day", "status"],
            batch_number,
        )
        status = col("status")
        windows_df = daily_df.withColumn(
            "window_start", explode(sequence(date_sub("day", days - 1), "day"))
        )
        health_df = windows_df.groupBy("window_start").agg(
            F.sum("count").alias("page_count"),
            count_pages_if(status == HTTP_RATE_LIMITED).alias("rate_limited_count"),
            count_pages_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias(
                "error_count"
            ),
            (count_pages_if(status == HTTP_OK) / F.sum("count")).alias("ok_share"),
        )
        table.write(health_df, batch_number)

    return LiveTable(
        table,
        deduplicate_stream(pages_df.filter(col("day").isNotNull())),
        process_batch,
    )


def live_monthly_report(
    observations: DataFrame,
    master_df: DataFrame,
    workspace: Workspace,
    rules: CleaningRules = DEFAULT_RULES,
) -> LiveTable:
    """Build the monthly report from ``master_df`` and update it from a stream of observations.

    Exact medians and top skills cannot be updated incrementally, but the underlying pay histogram
    and skill counts can. Each micro-batch adds its postings' new contributions and retracts those
    of their previous versions. Only the roles affected by either are rewritten and ranked.
    """
    contributions_table = workspace.live.table("report_rows", key=["uuid"])
    pay_table, skills_table = (
        workspace.live.table(name, key=["role"])
        for name in ("report_pay", "report_skills")
    )
    table = workspace.live.table("monthly_report", schemas.MONTHLY_REPORT, key=["role"])

    def prepare_report_rows(postings_df: DataFrame) -> DataFrame:
        return clean_postings(postings_df, rules).select(*published.REPORTED_COLUMNS)

    def update_report(
        added_df: DataFrame, removed_df: DataFrame, batch_number: int
    ) -> None:
        roles_df = checkpoint(
            added_df.select("role").union(removed_df.select("role")).distinct()
        )

        def update_counts(
            target: SavedTable,
            count_fn: Callable[[DataFrame], DataFrame],
            keys: list[str],
        ) -> DataFrame:
            retractions_df = count_fn(removed_df)
            negated_cols = {
                name: -col(name) for name in retractions_df.columns if name not in keys
            }
            deltas_df = count_fn(added_df).unionByName(
                retractions_df.withColumns(negated_cols)
            )
            return upsert_counts(target, deltas_df, keys, roles_df, batch_number)

        pay_df, skills_df = side_by_side(
            workspace.spark,
            lambda: update_counts(
                pay_table, _pay_histogram, ["month", "role", statistics.PAY_COLUMN]
            ),
            lambda: update_counts(skills_table, skill_frequencies, ["role", "skill"]),
        )
        stats_df = statistics.summarize_pay(pay_df, ["month", "role"])
        table.replace(
            published.monthly_report(stats_df, top_skills_text(skills_df)),
            withdraw=roles_df,
            number=batch_number,
        )

    def process_batch(updates_df: DataFrame, batch_number: int) -> None:
        added_df = checkpoint(prepare_report_rows(updates_df))
        update_report(
            added_df,
            contributions_table.read().join(updates_df, "uuid", "left_semi"),
            batch_number,
        )
        # Write this last: until the counts are committed, a replayed batch must still see the previous rows.
        contributions_table.replace(added_df, withdraw=updates_df, number=batch_number)

    if not table.exists():
        initial_df = contributions_table.write(
            prepare_report_rows(master_df), number=0
        ).read()
        update_report(initial_df, initial_df.limit(0), 0)
    return LiveTable(table, get_latest_valid_postings(observations), process_batch)


def _pay_histogram(rows: DataFrame) -> DataFrame:
    return statistics.monthly_histogram(statistics.pay_spans(rows))
