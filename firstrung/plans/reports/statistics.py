"""Mean salary, exact median salary and distinct posting count per role and period.

The mean and median weight each posting by its active months, while ``job_count`` counts it once.
A naive implementation would explode the table by month and run a distinct count over every uuid.
Instead, uuids are shuffled once, in :func:`pay_spans`. Weights and posting counts are then additive
and can be summed into salary histograms whose size barely grows with the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    explode,
    hll_sketch_estimate,
    lit,
    percentile_approx,
)

from firstrung.operators.quantiles import WEIGHT, quantiles, weighted_mean
from firstrung.plans.ingest.quality import posting_sketch
from firstrung.plans.reports.periods import (
    Period,
    explode_months,
    explode_periods,
    with_month_span,
)

PAY_COLUMN = "salary_midpoint"

# The relative rank error of the approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def pay_spans(df: DataFrame, keys: Sequence[str] = ("role",)) -> DataFrame:
    """Return ``keys``, salary, month span and additive counts: ``postings`` (distinct) and ``rows`` (with duplicates)."""
    grouped = with_month_span(df).groupBy(
        "uuid", *keys, PAY_COLUMN, "first_month", "last_month"
    )
    return grouped.agg(lit(1).alias("postings"), count("*").alias("rows")).drop("uuid")


def aggregate_spans(spans: DataFrame) -> DataFrame:
    """Sum the counts of identical spans. The extra shuffle pays off if the result is reused many times."""
    count_cols = ("postings", "rows")
    return spans.groupBy(*spans.drop(*count_cols).columns).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _pay_histogram(spans: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    return spans.groupBy(*keys, PAY_COLUMN).agg(
        F.sum(weight).alias(WEIGHT), F.sum("postings").alias("postings")
    )


def monthly_histogram(spans: DataFrame, keys: Sequence[str] = ("role",)) -> DataFrame:
    """Count rows (``WEIGHT``) and distinct ``postings`` per ``month``, ``keys`` and salary."""
    return _pay_histogram(explode_months(spans), ["month", *keys], col("rows"))


def summarize_pay(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``avg_salary``, ``median_salary`` and ``job_count`` for each group of a salary histogram."""
    avg_salary = weighted_mean(PAY_COLUMN).alias("avg_salary")
    job_count = F.sum("postings").alias("job_count")
    summary = quantiles(
        histogram, keys, PAY_COLUMN, {"median_salary": 0.5}, avg_salary, job_count
    )
    return summary.select(*keys, "avg_salary", "median_salary", "job_count")


def monthly_statistics(spans: DataFrame, keys: Sequence[str] = ("role",)) -> DataFrame:
    """Compute salary statistics per ``month`` number and ``keys``."""
    return summarize_pay(monthly_histogram(spans, keys), ["month", *keys])


def period_statistics(
    spans: DataFrame, periods: Sequence[Period], period_col: str = "timeframe"
) -> DataFrame:
    """Compute salary statistics per period and role."""
    keys = [period_col, "role"]
    weight = col("rows") * col("months")
    return summarize_pay(
        _pay_histogram(explode_periods(spans, periods, period_col), keys, weight), keys
    )


def approx_period_statistics(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Approximate :func:`period_statistics`, using sketches for the median and posting count.

    Only the sketches are shuffled, not the postings, which makes this the cheapest option for a
    very large history. The mean is still exact.
    """
    month_rows = explode_periods(with_month_span(df), periods).select(
        "timeframe",
        "role",
        "uuid",
        explode(array_repeat(PAY_COLUMN, col("months"))).alias(PAY_COLUMN),
    )
    return month_rows.groupBy("timeframe", "role").agg(
        avg(PAY_COLUMN).alias("avg_salary"),
        percentile_approx(col(PAY_COLUMN).cast("double"), 0.5, MEDIAN_ACCURACY).alias(
            "median_salary"
        ),
        hll_sketch_estimate(posting_sketch()).alias("job_count"),
    )
