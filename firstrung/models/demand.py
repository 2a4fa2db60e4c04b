"""Forecast monthly junior posting counts per category.

A single category has too few postings to estimate seasonality, so the market total is forecast
and then allocated by each category's share of the past year. The market forecast is the mean of
the last three months, scaled by the seasonal change over the same period a year earlier.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from firstrung.functions.dates import (
    month_number_to_string,
    month_number,
    date_to_month_number,
)
from firstrung.models.training import report_metrics
from firstrung.operators.lineage import checkpoint
from firstrung.sources.workspace import Workspace

HORIZON_MONTHS = 3
LEVEL_MONTHS = 3

# Apply seasonality only if last year's market level exceeds this fraction of the current level.
MIN_HISTORY_SHARE = 0.25


def forecast_demand(
    df: DataFrame, workspace: Workspace, start: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return ``forecast_count`` and ``actual_count`` per category and month, from the month of ``start``.

    The forecast uses only earlier months. Its error is reported with the past year's mean as a baseline.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon must be 1 to 12 months")
    start_month = date_to_month_number(start)
    month = col("month")
    demand = checkpoint(
        df.groupBy("category", month_number(col("posted_date")).alias("month")).agg(
            count_distinct("uuid").alias("postings")
        )
    )
    history = demand.filter(
        month.between(start_month - 12 - LEVEL_MONTHS, start_month - 1)
    )
    market_counts = dict(history.groupBy("month").sum("postings").collect())
    market_total = sum(
        market_counts.get(m, 0) for m in range(start_month - 12, start_month)
    )

    def sum_postings_between(first_month: int, last_month: int) -> Column:
        return F.sum(
            when(month.between(first_month, last_month), col("postings")).otherwise(0)
        )

    category_total = sum_postings_between(start_month - 12, start_month - 1)
    monthly_forecasts = [
        struct(
            lit(month_number_to_string(target_month)).alias("forecast_month"),
            sum_postings_between(target_month, target_month).alias("actual_count"),
            (
                category_total
                * _forecast_market(market_counts, start_month, target_month)
                / max(market_total, 1)
            ).alias("forecast_count"),
            (category_total / 12).alias("baseline_count"),
        )
        for target_month in range(start_month, start_month + horizon)
    ]
    forecasts = (
        demand.groupBy("category")
        .agg(F.min("month").alias("since"), array(*monthly_forecasts).alias("outlook"))
        .filter(col("since") < start_month)
        .select("category", inline("outlook"))
    )
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast_count") - col("actual_count"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(col("baseline_count") - col("actual_count"))).alias(
            "baseline_absolute_error"
        ),
    )
    report_metrics(errors, workspace, "demand")
    return forecasts.drop("baseline_count")


def _forecast_market(
    market_counts: Mapping[int, int], start_month: int, target_month: int
) -> float:
    level, prior_year_level = (
        fmean(market_counts.get(m, 0) for m in range(end - LEVEL_MONTHS, end))
        for end in (start_month, start_month - 12)
    )
    if prior_year_level <= MIN_HISTORY_SHARE * level:
        return level
    return level * market_counts.get(target_month - 12, 0) / prior_year_level
