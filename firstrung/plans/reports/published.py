"""Published reports and leaderboards, with rounded metrics for roles that have enough postings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit, when

from firstrung.functions.dates import format_month_number
from firstrung.functions.pay import round_pay
from firstrung.operators.ranking import top_n_per_group
from firstrung.plans.reports.periods import YEAR_TO_DATE, timeframes
from firstrung.plans.reports.statistics import pay_spans, period_statistics
from firstrung.plans.skills.per_role import skill_frequencies, top_skills_text
from firstrung.rules import MIN_POSTINGS, TOP_ROLES
from firstrung.sources import schemas

# Columns of the cleaned postings that the reports require.
REPORTED_COLUMNS = (
    "uuid",
    "role",
    "skills",
    "salary_midpoint",
    "posted_date",
    "last_seen_date",
)


def publishable_metrics(
    statistics: DataFrame, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Filter to groups with at least ``min_postings`` postings and round the salary columns."""
    eligible = statistics.filter(col("job_count") >= min_postings)
    return eligible.withColumns(
        {name: round_pay(name) for name in ("avg_salary", "median_salary")}
    )


def timeframe_report(
    statistics: DataFrame, top_skills: DataFrame, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return each role's salary metrics per timeframe, with its all-time top skills (null if none)."""
    metrics = publishable_metrics(statistics, min_postings)
    return metrics.join(top_skills, "role", "left").select(
        *schemas.TIMEFRAME_REPORT.names
    )


def build_report_from_clean_rows(
    df: DataFrame, as_of: date, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Build the :func:`timeframe_report` directly from cleaned rows, without intermediate tables."""
    statistics = period_statistics(pay_spans(df), timeframes(as_of))
    return timeframe_report(
        statistics, top_skills_text(skill_frequencies(df)), min_postings
    )


def monthly_report(
    statistics: DataFrame, top_skills: DataFrame, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return each role's salary metrics per month, with its all-time top skills (null if none)."""
    metrics = publishable_metrics(statistics, min_postings).withColumn(
        "active_month", format_month_number(col("month"))
    )
    return metrics.join(top_skills, "role", "left").select(
        *schemas.MONTHLY_REPORT.names
    )


def sort_for_export(report: DataFrame) -> DataFrame:
    """Sort a timeframe or monthly report for export. In both, the last column is the period."""
    return report.orderBy(desc("avg_salary"), "role", report.columns[-1])


def leaderboards(
    report: DataFrame, as_of: date, timeframe: str | None = None, roles: int = TOP_ROLES
) -> DataFrame:
    """Return the highest-paid roles for one or all timeframes, with bar chart labels."""
    if timeframe is not None:
        valid_timeframes = [period.name for period in timeframes(as_of)]
        if timeframe not in valid_timeframes:
            raise ValueError(
                f"Unknown timeframe {timeframe!r}; choose from {valid_timeframes}"
            )
        report = report.filter(col("timeframe") == timeframe)
    top_roles = top_n_per_group(
        report, ["timeframe"], [desc("avg_salary"), "role"], roles, "pay_rank"
    )
    timeframe_col = col("timeframe")
    return top_roles.select(
        "timeframe",
        "pay_rank",
        "role",
        "avg_salary",
        when(timeframe_col == YEAR_TO_DATE, f"{YEAR_TO_DATE} {as_of.year}")
        .otherwise(timeframe_col)
        .alias("timeframe_label"),
        concat(col("job_count").cast("string"), lit(" jobs")).alias("bar_text"),
    )
