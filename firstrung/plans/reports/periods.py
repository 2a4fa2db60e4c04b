"""Map postings to their active months and reporting timeframes."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from firstrung.functions.dates import (
    format_month_number,
    month_number,
    date_to_month_number,
    month_range,
)

YEAR_TO_DATE = "YTD"


class Period(NamedTuple):
    """A named, inclusive range of month numbers."""

    name: str
    first: int
    last: int


def timeframes_of_month(month: int) -> list[Period]:
    """Return the four overlapping timeframes for the given report month."""
    january = month - month % 12
    return [
        Period(YEAR_TO_DATE, january, month),
        Period("Last Month", month - 1, month - 1),
        Period("Last 6 Months", month - 5, month),
        Period("Last Year", january - 12, january - 1),
    ]


def timeframes(as_of: date) -> list[Period]:
    """Return the four overlapping timeframes for the report date ``as_of``."""
    return timeframes_of_month(date_to_month_number(as_of))


def with_month_span(df: DataFrame) -> DataFrame:
    """Add ``first_month`` and ``last_month``, the month numbers of the posted and last-seen dates."""
    return df.withColumns(
        {
            "first_month": month_number(col("posted_date")),
            "last_month": month_number(col("last_seen_date")),
        }
    )


def explode_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``month`` number. Reversed spans produce no rows."""
    return spans.withColumn(
        "month", explode(month_range(col("first_month"), col("last_month")))
    )


def explode_periods(
    spans: DataFrame, periods: Sequence[Period], period_col: str = "timeframe"
) -> DataFrame:
    """Explode each span into one row per overlapping period, with the overlap length in ``months``.

    The overlap is computed arithmetically, so the cost does not depend on how long a posting was
    active.
    """
    overlaps = [
        struct(
            lit(period.name).alias(period_col),
            (
                least("last_month", lit(period.last))
                - greatest("first_month", lit(period.first))
                + 1
            ).alias("months"),
        )
        for period in periods
    ]
    return spans.select("*", inline(array(*overlaps))).filter(col("months") > 0)


def with_active_months(df: DataFrame) -> DataFrame:
    """Explode each row by ``active_month`` (``yyyy-MM``), from its posted to its last-seen date."""
    exploded = explode_months(with_month_span(df))
    return exploded.select(
        *df.columns, format_month_number(col("month")).alias("active_month")
    )
