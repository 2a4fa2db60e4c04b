"""Posting-level streaming tables: master, clean postings, new postings, pay changes and pay alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from firstrung.functions.pay import salary_midpoint
from firstrung.jobs.ingest import archive_batches, log_batches
from firstrung.operators.joins import find_new_rows, lookup_join
from firstrung.operators.ranking import first_per_key
from firstrung.plans.cleaning.postings import clean_postings
from firstrung.plans.ingest import pages
from firstrung.plans.ingest.master import (
    ARRIVAL_ORDER,
    batch_counts,
    is_valid,
    get_latest_valid_postings,
)
from firstrung.rules import DEFAULT_RULES, MAX_PAGES, CleaningRules
from firstrung.session import side_by_side
from firstrung.sources import schemas
from firstrung.sources.workspace import Workspace
from firstrung.streaming.deliveries import LiveTable

# Alert on offers of at least this multiple of the role's published median for this timeframe.
ALERT_FACTOR = 1.25
ALERT_TIMEFRAME = "Last 6 Months"


def live_master(
    responses: DataFrame, workspace: Workspace, max_pages: int = MAX_PAGES
) -> LiveTable:
    """Build the master table from a stream of responses, with each posting's batch, page and page position.

    All pages of a fetch batch must land together, so write each batch as one file. Batches are
    archived and logged as in the ingest job. A late batch never overwrites one with a higher ID.
    """
    schema = schemas.record(
        *schemas.MASTER, batch_id=schemas.LONG, page=schemas.INT, place=schemas.INT
    )
    table = workspace.live.table("master", schema, key=["uuid"])
    arrival_order = struct(*pages.PAGE_ARRIVAL_ORDER)

    def upsert(valid_df: DataFrame, batch_number: int) -> None:
        updates_df = get_latest_valid_postings(valid_df, pages.PAGE_ARRIVAL_ORDER)
        if table.exists():
            existing_df = table.read().join(
                valid_df.select("uuid").distinct(), "uuid", "left_semi"
            )
            updates_df = updates_df.join(
                existing_df.select("uuid", arrival_order.alias("stored")),
                "uuid",
                "left",
            )
            updates_df = updates_df.filter(
                col("stored").isNull() | (arrival_order > col("stored"))
            )
        table.replace(updates_df.select(*schema.names), number=batch_number)

    def process_batch(decoded_df: DataFrame, batch_number: int) -> None:
        valid_df = pages.accepted_postings(decoded_df).filter(is_valid())
        side_by_side(
            workspace.spark,
            lambda: upsert(valid_df, batch_number),
            lambda: archive_batches(decoded_df, workspace.live),
            lambda: log_batches(batch_counts(decoded_df), workspace.live),
        )

    return LiveTable(
        table,
        responses,
        process_batch,
        prepare=lambda batch_df: pages.decode_pages(batch_df, max_pages),
    )


def live_clean_table(
    observations: DataFrame,
    master_df: DataFrame,
    workspace: Workspace,
    rules: CleaningRules = DEFAULT_RULES,
) -> LiveTable:
    """Build the clean table from ``master_df`` and update it from a stream of observations.

    Each micro-batch upserts its postings and deletes those that no longer pass the cleaning rules.
    The changes are computed without reading the table.
    """
    table = workspace.live.table("clean", schemas.CLEAN, key=["uuid"])
    table.write(clean_postings(master_df, rules), number=0)

    def process_batch(updates_df: DataFrame, batch_number: int) -> None:
        table.replace(
            clean_postings(updates_df, rules), withdraw=updates_df, number=batch_number
        )

    return LiveTable(table, get_latest_valid_postings(observations), process_batch)


def live_new_postings(
    observations: DataFrame, master_df: DataFrame, workspace: Workspace
) -> LiveTable:
    """Track the earliest valid observation of each posting that is not in ``master_df``."""
    columns = [
        "uuid",
        "title",
        "category",
        "salary_minimum",
        "salary_maximum",
        "scraped_raw",
        *ARRIVAL_ORDER,
    ]
    earliest_df = first_per_key(
        observations.filter(is_valid()).select(*columns), ["uuid"], ARRIVAL_ORDER
    ).drop("seq")
    table = workspace.live.table("newcomers", earliest_df.schema, key=["uuid"])

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.replace(find_new_rows(batch_df, master_df, "uuid"), number=batch_number)

    return LiveTable(table, earliest_df, process_batch)


def live_pay_changes(
    observations: DataFrame, workspace: Workspace, rules: CleaningRules = DEFAULT_RULES
) -> LiveTable:
    """Track postings whose pay has changed since they were first seen: ``raised``, ``cut`` or ``reverted``."""
    midpoint = salary_midpoint()
    arrival_order = struct(*ARRIVAL_ORDER)
    first = col("first_midpoint")
    latest = col("latest_midpoint")
    changes_df = (
        observations.filter(is_valid() & (col("salary_type") == rules.pay_period))
        .groupBy("uuid")
        .agg(
            min_by(midpoint, arrival_order).alias("first_midpoint"),
            max_by(midpoint, arrival_order).alias("latest_midpoint"),
            F.min(midpoint).alias("lowest_midpoint"),
            F.max(midpoint).alias("highest_midpoint"),
        )
        .filter(col("lowest_midpoint") < col("highest_midpoint"))
        .withColumn(
            "direction",
            when(latest > first, "raised")
            .when(latest < first, "cut")
            .otherwise("reverted"),
        )
    )
    table = workspace.live.table("pay_changes", changes_df.schema, key=["uuid"])
    return LiveTable(
        table,
        changes_df,
        lambda batch_df, batch_number: table.replace(batch_df, number=batch_number),
    )


def live_pay_alerts(
    observations: DataFrame,
    report_df: DataFrame,
    workspace: Workspace,
    factor: float = ALERT_FACTOR,
    rules: CleaningRules = DEFAULT_RULES,
) -> LiveTable:
    """Emit one alert per distinct offer of at least ``factor`` times its role's median in ``report_df``.

    The medians are persisted on the first start, so a resumed stream uses the same baseline. The
    stream is stateless: new alerts are deduplicated against the alerts table.
    """
    published_df = report_df.filter(col("timeframe") == ALERT_TIMEFRAME).select(
        "role", col("median_salary").alias("role_median")
    )
    medians_df = (
        workspace.live.table("pay_alert_medians").write(published_df, number=0).read()
    )
    keys = ["uuid", "role", "salary_midpoint"]
    offers_df = clean_postings(observations.filter(is_valid()), rules).select(*keys)
    table = workspace.live.table(
        "pay_alerts",
        schemas.record(*offers_df.schema, role_median=schemas.INT),
        key=keys,
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        alerts_df = lookup_join(batch_df, medians_df, ["role"]).filter(
            col("salary_midpoint") >= factor * col("role_median")
        )
        table.replace(
            (
                find_new_rows(alerts_df, table.read(), *keys)
                if table.exists()
                else alerts_df
            ),
            number=batch_number,
        )

    return LiveTable(table, offers_df, process_batch, prepare=DataFrame.distinct)
