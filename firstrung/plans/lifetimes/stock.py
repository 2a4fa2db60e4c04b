"""Daily open posting counts and survival curves.

Postings are pre-aggregated by day, so every window runs over one row per category and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lead,
    lit,
    product,
    sequence,
    struct,
    when,
)

# A posting is considered closed once it has been absent from the feed for more than this many days.
CLOSED_AFTER_DAYS = 7


def _distinct_listings(df: DataFrame) -> DataFrame:
    """Deduplicate postings across roles, keeping only those with ``posted_date <= last_seen_date``."""
    valid_postings = df.filter(col("posted_date") <= col("last_seen_date"))
    return valid_postings.select(
        "uuid", "category", "posted_date", "last_seen_date"
    ).distinct()


def count_daily_open_postings(df: DataFrame) -> DataFrame:
    """Count opened, closed and open postings per category and day, including days with no events.

    Each posting emits one open and one close event, regardless of its duration. The open count is
    the running balance of those events, forward-filled over the days between them.
    """
    events = array(
        struct(col("posted_date").alias("day"), lit(True).alias("opens")),
        struct(col("last_seen_date").alias("day"), lit(False).alias("opens")),
    )
    daily_event_counts = (
        _distinct_listings(df)
        .select("category", inline(events))
        .groupBy("category", "day")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    intervals = daily_event_counts.withColumns(
        {
            "open_overnight": F.sum(col("opened") - col("closed")).over(
                category_window
            ),
            "quiet_until": coalesce(
                date_sub(lead("day").over(category_window), 1), "day"
            ),
        }
    )
    is_event_day = col("calendar_date") == col("day")
    opened_count, closed_count = (
        when(is_event_day, col(name)).otherwise(0) for name in ("opened", "closed")
    )
    return intervals.withColumn(
        "calendar_date", explode(sequence("day", "quiet_until"))
    ).select(
        "category",
        "calendar_date",
        opened_count.alias("opened_count"),
        closed_count.alias("closed_count"),
        (col("open_overnight") + closed_count).alias("open_count"),
    )


def survival_curve(
    df: DataFrame, closed_after_days: int = CLOSED_AFTER_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each category's postings by duration in days.

    Postings that are still open are right-censored: they count as at risk for their observed duration.
    """
    feed_end_date = df.select(F.max("last_seen_date")).scalar()
    durations = (
        _distinct_listings(df)
        .withColumn(
            "closed", datediff(feed_end_date, "last_seen_date") > closed_after_days
        )
        .groupBy(
            "category", datediff("last_seen_date", "posted_date").alias("duration_days")
        )
        .agg(count("*").alias("postings"), count_if("closed").alias("closed_count"))
    )
    category_window = Window.partitionBy("category")
    at_risk = F.sum("postings").over(category_window.orderBy(desc("duration_days")))
    survival = product(1 - col("closed_count") / col("at_risk")).over(
        category_window.orderBy("duration_days")
    )
    return (
        durations.select(
            "category", "duration_days", at_risk.alias("at_risk"), "closed_count"
        )
        .filter(col("closed_count") > 0)
        .withColumn("still_up_share", survival)
    )
