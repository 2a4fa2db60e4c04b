"""Exact, interpolated quantiles from a histogram.

Spark's ``median`` buffers a whole group in one task's memory. Here the rows are first counted per
distinct value, which distributes a skewed group across the cluster and reduces it to its distinct
values. Only those are sorted, and the sort can spill to disk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

WEIGHT = "weight"


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows per group and value, in the column ``WEIGHT``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias(WEIGHT))


def weighted_mean(value_col: str) -> Column:
    """Return an aggregate expression for the mean of a histogram's values, weighted by ``WEIGHT``."""
    return F.sum(col(value_col).cast("double") * col(WEIGHT)) / F.sum(WEIGHT)


def quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute one quantile column per named probability, plus ``extra_aggs``, for each histogram group.

    With a group's n rows sorted and indexed from 0, the p-quantile lies at position p * (n - 1) and
    is linearly interpolated between the adjacent rows.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "_rows_so_far": F.sum(WEIGHT).over(cumulative_window),
            "_last_row": F.sum(WEIGHT).over(unbounded_window) - 1,
        }
    )

    def value_at(row_index: Column) -> Column:
        return F.min(when(col("_rows_so_far") > row_index, col(value_col))).cast(
            "double"
        )

    def quantile(probability: float) -> Column:
        position = col("_last_row") * float(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_counts.groupBy(*keys).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        *extra_aggs
    )
