"""Compare each posting's pay with other postings for the same role."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, unix_date, when

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import stage
from firstrung.operators.quantiles import WEIGHT, histogram, quantiles
from firstrung.plans.reports.statistics import PAY_COLUMN
from firstrung.rules import MIN_POSTINGS

# Pay is an outlier if it is more than this many median absolute deviations (MAD) from the median.
OUTLIER_MAD_THRESHOLD = 5

PEER_WINDOW_DAYS = 90


def find_outliers(
    df: DataFrame,
    threshold: float = OUTLIER_MAD_THRESHOLD,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Return postings whose pay is a ``high`` or ``low`` outlier for their role.

    Outliers are more than ``threshold`` MADs from the median. Both statistics are robust, so
    outliers cannot mask each other. A role in which most postings have identical pay has a MAD of
    zero and is skipped.
    """
    postings = df.select("uuid", "role", PAY_COLUMN).distinct()
    pay_histogram = histogram(postings, ["role"], PAY_COLUMN)
    medians = quantiles(
        pay_histogram,
        ["role"],
        PAY_COLUMN,
        {"role_median": 0.5},
        F.sum(WEIGHT).alias("postings"),
    )
    deviation = F.abs(col(PAY_COLUMN) - col("role_median"))
    with_medians = pay_histogram.join(
        medians.filter(col("postings") >= min_postings), "role"
    )
    role_stats = quantiles(
        with_medians.withColumn("deviation", deviation),
        ["role", "role_median"],
        "deviation",
        {"role_spread": 0.5},
    )
    return (
        lookup_join(
            postings, stage(role_stats.filter(col("role_spread") > 0)), ["role"]
        )
        .filter(deviation > threshold * col("role_spread"))
        .withColumn(
            "direction",
            when(col(PAY_COLUMN) > col("role_median"), "high").otherwise("low"),
        )
    )


def compare_to_recent_peers(
    df: DataFrame, window_days: int = PEER_WINDOW_DAYS, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Compare each posting's pay with its role's mean over the preceding ``window_days`` days.

    Postings are pre-aggregated, so the sliding window runs over one row per role and day
    regardless of posting volume.
    """
    postings = df.select(
        "uuid", "role", PAY_COLUMN, unix_date("posted_date").alias("day")
    ).distinct()
    daily_totals = postings.groupBy("role", "day").agg(
        count("*").alias("postings"), F.sum(col(PAY_COLUMN).cast("double")).alias("pay")
    )
    trailing_window = (
        Window.partitionBy("role").orderBy("day").rangeBetween(-window_days, -1)
    )
    peer_count = coalesce(F.sum("postings").over(trailing_window), lit(0))
    peer_stats = daily_totals.select(
        "role",
        "day",
        peer_count.alias("peer_count"),
        when(
            peer_count >= min_postings, F.sum("pay").over(trailing_window) / peer_count
        ).alias("peer_avg"),
    )
    with_peer_stats = lookup_join(postings, peer_stats, ["role", "day"], "left")
    return with_peer_stats.drop("day").withColumn(
        "pay_ratio", try_divide(PAY_COLUMN, "peer_avg")
    )
