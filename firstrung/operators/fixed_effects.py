"""Least-squares fit of the two-way fixed effects model ``value = unit effect + period effect``.

There may be any number of units. Their effects are partialled out on the cluster (the
Frisch-Waugh-Lovell theorem), which leaves one normal equation per period. Periods are calendar
months or coarser, which bounds both the number of cells per unit and the number of unknowns.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, inline, struct

from firstrung.operators.lineage import checkpoint

_TOLERANCE, _STEPS_PER_UNKNOWN = 1e-12, 20

# Linear operator on period effects: for each period, sums the mean effect of each row's unit over its rows.
Coupling = Callable[[np.ndarray], np.ndarray]


def estimate_period_effects(
    df: DataFrame, unit_cols: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Return the ``row_count`` and the ``effect`` relative to the base period for each integer period.

    The base is the period with the most rows, the earliest on ties. The effect is null for periods
    that are not connected to the base through shared units.
    """
    cells = df.groupBy(*unit_cols, col(period_col).alias("period")).agg(
        count("*").alias("rows"), F.sum(value_col).alias("total")
    )
    units = checkpoint(
        cells.groupBy(*unit_cols).agg(
            collect_list(struct("period", "rows", "total")).alias("cells"),
            F.sum("rows").alias("unit_rows"),
            (F.sum("total") / F.sum("rows")).alias("unit_mean"),
        )
    )
    period_stats = (
        units.select("unit_mean", inline("cells"))
        .groupBy("period")
        .agg(F.sum("rows"), F.sum(col("total") - col("rows") * col("unit_mean")))
        .toArrow()
        .sort_by("period")
    )
    periods, row_counts, demeaned_sums = (
        column.to_numpy() for column in period_stats.columns
    )
    effects = (
        _solve(_build_coupling(units, periods), row_counts, demeaned_sums)
        if len(periods)
        else demeaned_sums
    )
    result = pa.table(
        {
            period_col: periods,
            "row_count": row_counts,
            "effect": pa.array(effects, mask=np.isnan(effects)),
        }
    )
    return df.sparkSession.createDataFrame(result)


def _build_coupling(units: DataFrame, periods: np.ndarray) -> Coupling:
    """Build the sparse coupling operator in one pass, with entries only for pairs of periods that share a unit."""
    entries = (
        units.select("*", inline("cells"))
        .select(
            "period",
            (col("rows") / col("unit_rows")).alias("share"),
            explode("cells").alias("other"),
        )
        .groupBy("period", col("other.period").alias("other_period"))
        .agg(F.sum(col("share") * col("other.rows")))
    )
    rows, columns, weights = (column.to_numpy() for column in entries.toArrow().columns)
    rows, columns = periods.searchsorted(rows), periods.searchsorted(columns)
    return lambda effects: np.bincount(rows, weights * effects[columns], len(periods))


def _solve(
    coupling: Coupling, row_counts: np.ndarray, demeaned_sums: np.ndarray
) -> np.ndarray:
    """Solve the normal equations with the base effect fixed at 0. Periods not connected to the base get NaN."""
    is_base = np.arange(len(row_counts)) == row_counts.argmax()
    is_connected = is_base
    while (
        expanded := coupling(is_connected.astype(float)) > 0
    ).sum() > is_connected.sum():
        is_connected = expanded
    is_free = is_connected & ~is_base
    effects = _conjugate_gradient(
        lambda x: (row_counts * x - coupling(x)) * is_free,
        demeaned_sums * is_free,
        row_counts,
    )
    return np.where(is_connected, effects, np.nan)


def _conjugate_gradient(
    matvec: Coupling, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for x, using the matrix's approximate ``diagonal`` as a preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    # In exact arithmetic, one iteration per unknown would be enough.
    for _ in range(_STEPS_PER_UNKNOWN * len(rhs) + 1):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError("The least-squares fit did not converge")
