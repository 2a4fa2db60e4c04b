"""Detect postings that are relisted under the same uuid after a gap or reposted under a new uuid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    datediff,
    first,
    floor,
    lag,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from firstrung.functions.dates import (
    SECONDS_PER_DAY,
    leading_date,
    seconds_to_timestamp,
    timestamp_to_seconds,
)
from firstrung.functions.lists import sorted_distinct_elements
from firstrung.operators.ordering import PLACE, SLICE, sliced

# Maximum gap, in days, within an observation session (spell) and within a repost chain.
SPELL_GAP_DAYS = 30
REPOST_GAP_DAYS = 45


def sessionize_observations(
    observations: DataFrame, max_gap_days: int = SPELL_GAP_DAYS
) -> DataFrame:
    """Group each posting's observations into sessions with no gap longer than ``max_gap_days``.

    Observations are pre-aggregated into time buckets as wide as the maximum gap, since a bucket
    cannot span two sessions. With the default gap, even a posting observed in every batch reduces
    to about 12 rows per year.
    """
    max_gap_seconds = max_gap_days * SECONDS_PER_DAY
    distinct_observations = (
        observations.filter(col("uuid").isNotNull())
        .select("uuid", "scraped_raw")
        .distinct()
    )
    buckets = (
        distinct_observations.withColumn(
            "second", timestamp_to_seconds(col("scraped_raw"))
        )
        .groupBy("uuid", floor(col("second") / max(max_gap_seconds, 1)).alias("block"))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("second").alias("sightings"),
        )
        .filter(col("sightings") > 0)
    )
    posting_window = Window.partitionBy("uuid").orderBy("block")
    is_new_session = col("first") - lag("last").over(posting_window) > max_gap_seconds
    return (
        buckets.withColumn(
            "spell_no", (count_if(is_new_session).over(posting_window) + 1).cast("int")
        )
        .groupBy("uuid", "spell_no")
        .agg(
            seconds_to_timestamp(F.min("first")).alias("first_seen"),
            seconds_to_timestamp(F.max("last")).alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
    )


def find_reposts(master: DataFrame, max_gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Group postings of the same ad into repost chains with no gap longer than ``max_gap_days``.

    An ad is identified by its title, category and skill set, and only their SHA-256 hash is
    shuffled. Chains are computed on one row per ad, day and slice of the sort order, which avoids
    skew from a mass-posted ad or from many duplicates on a single day.
    """
    skills = sorted_distinct_elements("skills")
    ad_hash = unhex(
        sha2(to_json(struct("title", "category", skills.alias("skills"))), 256)
    )
    postings = (
        master.filter(col("title").isNotNull() & array_max("skills").isNotNull())
        .select(
            "uuid", ad_hash.alias("ad"), leading_date(col("posted_raw")).alias("day")
        )
        .filter(col("day").isNotNull())
    )
    sorted_postings = sliced(postings, ["ad", "day", "uuid"])
    group_keys = ["ad", "day", SLICE]
    groups = sorted_postings.groupBy(*group_keys).agg(
        count("*").alias("postings"),
        F.min(PLACE).alias("first_place"),
        F.min("uuid").alias("lowest_uuid"),
    )
    ad_window = Window.partitionBy("ad").orderBy("day", SLICE)
    chained_groups = groups.withColumn(
        "pause", datediff("day", lag("day").over(ad_window))
    ).withColumn("chain", count_if(col("pause") > max_gap_days).over(ad_window))
    chain_window = Window.partitionBy("ad", "chain").orderBy("day", SLICE)
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_offsets = chained_groups.withColumns(
        {
            "first_uuid": first("lowest_uuid").over(chain_window),
            "earlier": F.sum("postings").over(chain_window) - col("postings"),
            "chain_size": F.sum("postings").over(full_chain_window),
        }
    ).filter(col("chain_size") > 1)
    index_in_group = col(PLACE) - col("first_place")
    return sorted_postings.join(group_offsets, group_keys).select(
        "uuid",
        "first_uuid",
        (col("earlier") + index_in_group).alias("repost_no"),
        "chain_size",
        when(index_in_group > 0, 0)
        .when(col("earlier") > 0, col("pause"))
        .alias("gap_days"),
    )
