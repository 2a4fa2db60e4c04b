"""Reconstruct the version history of each posting and point-in-time snapshots of the master table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from firstrung.functions.dates import stamp_date
from firstrung.operators.ordering import collapse_runs
from firstrung.plans.ingest.master import ARRIVAL_ORDER, is_valid

# A change in any of these columns starts a new version of a posting.
VERSIONED_COLUMNS = (
    "title",
    "position",
    "salary_minimum",
    "salary_maximum",
    "salary_type",
)

# Default columns included in a master snapshot.
AUDITED_COLUMNS = ("title", "salary_minimum", "salary_maximum", "scraped_raw")


def version_history(
    observations: DataFrame, columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Return one row per posting version: a run of consecutive valid observations with equal ``columns``.

    ``until_batch_id`` is the batch in which the next version began, or null for the current version.
    """
    valid_observations = observations.filter(is_valid()).select(
        "uuid", *ARRIVAL_ORDER, *columns
    )
    return collapse_runs(
        valid_observations, "uuid", ARRIVAL_ORDER, columns, distinct=True
    ).select(
        "uuid",
        col("run_no").alias("version_no"),
        *columns,
        col("run_start.batch_id").alias("from_batch_id"),
        col("next_start.batch_id").alias("until_batch_id"),
        col("run_length").alias("sightings"),
    )


def master_snapshots(
    master: DataFrame,
    observations: DataFrame,
    cutoffs: Sequence[date],
    columns: Sequence[str] = AUDITED_COLUMNS,
) -> DataFrame:
    """Reconstruct the master as of the start of each cutoff date, from the data fetched before it.

    ``batch_id`` is null where the stored row had not yet been replaced. All cutoffs share one
    aggregation and one join; rows are exploded per cutoff only afterwards.
    """
    valid_observations = observations.filter(is_valid()).withColumn(
        "day", stamp_date(col("scraped_raw"))
    )
    record = struct(*columns, "batch_id")
    latest = (
        valid_observations.filter(col("day") < lit(max(cutoffs)))
        .groupBy("uuid")
        .agg(
            array(
                *(
                    max_by(record, when(col("day") < lit(day), struct(*ARRIVAL_ORDER)))
                    for day in cutoffs
                )
            ).alias("latest")
        )
    )
    stored = master.select(
        "uuid",
        struct(*columns, lit(None).cast("long").alias("batch_id")).alias("stored"),
    )
    return (
        stored.join(latest, "uuid", "full")
        .select("*", posexplode(lit(list(cutoffs))).alias("cutoff_no", "cutoff_date"))
        .withColumn("row", coalesce(get("latest", "cutoff_no"), "stored"))
        .filter(col("row").isNotNull())
        .select("cutoff_date", "uuid", "row.*")
    )
