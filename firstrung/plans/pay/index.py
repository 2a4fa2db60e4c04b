"""Monthly pay index adjusted for changes in the mix of roles and levels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, ln

from firstrung.functions.dates import format_month_number, month_number
from firstrung.operators.fixed_effects import estimate_period_effects
from firstrung.plans.reports.statistics import PAY_COLUMN


def mix_adjusted_index(df: DataFrame) -> DataFrame:
    """Compute a mix-adjusted monthly pay index, set to 100 in the month with the most postings.

    Log pay is fitted with one fixed effect per (role, level) pair and one per month. A month that
    is not connected to the base month through shared pairs, directly or transitively, cannot be
    compared with it and has a null index.
    """
    postings = (
        df.filter(col(PAY_COLUMN) > 0)
        .select("uuid", "role", "position", PAY_COLUMN, "posted_date")
        .distinct()
    )
    model_input = postings.select(
        "role",
        "position",
        month_number(col("posted_date")).alias("month"),
        ln(PAY_COLUMN).alias("log_pay"),
    )
    return estimate_period_effects(
        model_input, ["role", "position"], "month", "log_pay"
    ).select(
        format_month_number(col("month")).alias("posted_month"),
        "row_count",
        (100 * exp("effect")).alias("pay_index"),
    )
