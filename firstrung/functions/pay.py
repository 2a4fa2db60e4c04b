"""Column expressions for salary calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, col, lit


def salary_midpoint(
    min_col: str = "salary_minimum", max_col: str = "salary_maximum"
) -> Column:
    """Return the overflow-safe mean of two integer columns, truncated toward zero."""
    return call_function(
        "div", col(min_col).cast("decimal(20,0)") + col(max_col), lit(2)
    )


def round_pay(amount_col: str) -> Column:
    """Round an amount to an integer for reporting, using half-even rounding. Return null on overflow."""
    return bround(amount_col).try_cast("int").alias(amount_col)


def whole_number(text: Column) -> Column:
    """Parse a string such as ``2500`` or ``2500.0`` as an integer, truncated toward zero; null if invalid."""
    return text.try_cast("decimal(38,18)").try_cast("long")
