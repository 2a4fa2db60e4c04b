"""Pay percentiles and subtotals. All medians are exact and computed from pay histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, year

from firstrung.functions.lists import distinct_elements
from firstrung.operators.joins import lookup_join
from firstrung.operators.quantiles import WEIGHT, histogram, quantiles, weighted_mean
from firstrung.plans.reports.statistics import PAY_COLUMN
from firstrung.rules import MIN_POSTINGS

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def pay_bands(df: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Compute pay ``PERCENTILES`` for each role and level with at least ``min_postings`` postings."""
    group_keys = ["role", "position"]
    pay_histogram = histogram(
        df.select("uuid", *group_keys, PAY_COLUMN).distinct(), group_keys, PAY_COLUMN
    )
    bands = quantiles(
        pay_histogram,
        group_keys,
        PAY_COLUMN,
        PERCENTILES,
        F.sum(WEIGHT).alias("job_count"),
    )
    return bands.filter(col("job_count") >= min_postings).select(
        *group_keys, "job_count", *PERCENTILES
    )


def pay_subtotals(df: DataFrame) -> DataFrame:
    """Compute a cube of posting count, mean and median pay by category, level and posting year.

    A null dimension marks a subtotal over all its values. The eight grouping sets are aggregated
    from the finest-grained histogram rather than from individual postings.
    """
    dimensions = ["category", "position", "posted_year"]
    postings = df.select(
        "uuid", "category", "position", "posted_date", PAY_COLUMN
    ).distinct()
    base_histogram = histogram(
        postings.withColumn("posted_year", year("posted_date")), dimensions, PAY_COLUMN
    )
    grouping_sets = [[PAY_COLUMN]]
    for dimension in dimensions:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    counts = base_histogram.groupingSets(grouping_sets, *dimensions, PAY_COLUMN).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    aggregates = F.sum(WEIGHT).alias("job_count"), weighted_mean(PAY_COLUMN).alias(
        "avg_salary"
    )
    cube = quantiles(
        counts, dimensions, PAY_COLUMN, {"median_salary": 0.5}, *aggregates
    )
    return cube.select(*dimensions, "job_count", "avg_salary", "median_salary")


def employment_mix(df: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Compute posting count, share of the role's postings and median pay per role and employment type."""
    postings = df.select(
        "uuid", "role", PAY_COLUMN, distinct_elements("employment_types").alias("types")
    ).distinct()
    pay_histogram = histogram(postings, ["role", "types"], PAY_COLUMN)
    role_counts = pay_histogram.groupBy("role").agg(
        F.sum(WEIGHT).alias("role_postings")
    )
    group_keys = ["role", "employment_type"]
    counts = (
        pay_histogram.withColumn("employment_type", explode_outer("types"))
        .filter(col("employment_type").isNotNull())
        .groupBy(*group_keys, PAY_COLUMN)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    type_stats = quantiles(
        counts,
        group_keys,
        PAY_COLUMN,
        {"median_salary": 0.5},
        F.sum(WEIGHT).alias("job_count"),
    )
    return lookup_join(
        type_stats, role_counts.filter(col("role_postings") >= min_postings), ["role"]
    ).select(
        *group_keys,
        "job_count",
        (col("job_count") / col("role_postings")).alias("role_share"),
        "median_salary"
    )
