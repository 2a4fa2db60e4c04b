"""Time-series reports: historical reports, monthly restatements and salary trends."""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from firstrung.functions.dates import (
    month_number_to_string,
    format_month_number,
    date_to_month_number,
)
from firstrung.plans.cleaning.postings import clean_postings
from firstrung.plans.reports.periods import Period, explode_months, timeframes_of_month
from firstrung.plans.reports.published import publishable_metrics
from firstrung.plans.reports.statistics import (
    PAY_COLUMN,
    aggregate_spans,
    monthly_statistics,
    pay_spans,
    period_statistics,
)
from firstrung.rules import DEFAULT_RULES, MIN_POSTINGS, CleaningRules

METRIC_COLUMNS = ("avg_salary", "median_salary", "job_count")


def past_reports(
    df: DataFrame, start_date: date, end_date: date, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return timeframe metrics for each ``report_month`` from ``start_date`` to ``end_date``, inclusive.

    Many reports share a month range (e.g. "Last Year" is the same all year), so each distinct
    range is computed once and labelled afterwards.
    """
    if date_to_month_number(start_date) > date_to_month_number(end_date):
        raise ValueError("The first report month lies after the last")
    labels_by_range = defaultdict(list)
    for month in range(
        date_to_month_number(start_date), date_to_month_number(end_date) + 1
    ):
        for period in timeframes_of_month(month):
            label = struct(
                lit(month_number_to_string(month)).alias("report_month"),
                lit(period.name).alias("timeframe"),
            )
            labels_by_range[
                Period(f"{period.first}-{period.last}", period.first, period.last)
            ].append(label)
    label_map = map_from_arrays(
        lit([period.name for period in labels_by_range]),
        array(*(array(*labels) for labels in labels_by_range.values())),
    )
    metrics = publishable_metrics(
        period_statistics(
            aggregate_spans(pay_spans(df)), list(labels_by_range), "range"
        ),
        min_postings,
    )
    return metrics.select(inline(label_map[col("range")]), "role", *METRIC_COLUMNS)


def find_restatements(
    master: DataFrame,
    updates: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Return the published monthly metrics that change when ``updates`` are upserted into ``master``.

    The master table is cleaned once for both versions of the report. Unchanged postings count in
    both versions, replaced postings only in the old one, and updates only in the new one.
    """
    updated_keys = updates.select("uuid", lit(["old"]).alias("editions"))
    existing = clean_postings(master, rules).join(updated_keys, "uuid", "left")
    versioned = existing.withColumn(
        "editions", coalesce("editions", lit(["old", "new"]))
    ).unionByName(clean_postings(updates, rules).withColumn("editions", lit(["new"])))
    spans = pay_spans(versioned, ["role", "editions"]).withColumn(
        "edition", explode("editions")
    )
    metrics = publishable_metrics(
        monthly_statistics(spans, ["role", "edition"]), min_postings
    )

    def get_version_metrics(version: str) -> Column:
        return F.max(when(col("edition") == version, struct(*METRIC_COLUMNS))).alias(
            version
        )

    old, new = col("old"), col("new")
    return (
        metrics.groupBy("month", "role")
        .agg(get_version_metrics("old"), get_version_metrics("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            format_month_number(col("month")).alias("active_month"),
            "role",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("restated")
            .alias("change_type"),
            *(
                col(f"{version}.{name}").alias(f"{version}_{name}")
                for name in METRIC_COLUMNS
                for version in ("old", "new")
            ),
        )
    )


def pay_trend(df: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Return each role's monthly mean salary with MoM and YoY ratios and a three-month rolling mean.

    Ratios are null if the comparison month is missing or below ``min_postings``. The rolling mean
    also includes months below that threshold. Windows run over one row per role and calendar month.
    """
    monthly_totals = (
        explode_months(pay_spans(df))
        .groupBy("role", "month")
        .agg(
            F.sum("postings").alias("job_count"),
            F.sum("rows").alias("rows"),
            F.sum(col(PAY_COLUMN).cast("double") * col("rows")).alias("pay"),
        )
    )
    role_window = Window.partitionBy("role").orderBy("month")
    is_publishable = col("job_count") >= min_postings
    avg_salary = col("pay") / col("rows")

    def compute_lag_ratio(lag_months: int) -> Column:
        previous_avg = F.max(when(is_publishable, avg_salary)).over(
            role_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide(avg_salary, previous_avg)

    rolling_window = role_window.rangeBetween(-2, 0)
    return monthly_totals.select(
        "role",
        format_month_number(col("month")).alias("active_month"),
        "job_count",
        avg_salary.alias("avg_salary"),
        compute_lag_ratio(1).alias("month_ratio"),
        compute_lag_ratio(12).alias("year_ratio"),
        (F.sum("pay").over(rolling_window) / F.sum("rows").over(rolling_window)).alias(
            "three_month_avg"
        ),
    ).filter(is_publishable)
