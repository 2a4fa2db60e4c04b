"""Skill demand in the clean table, by role and category. Skills are matched by exact string."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
)

from firstrung.functions.dates import month_number, date_to_month_number
from firstrung.functions.lists import distinct_elements, split_list_text
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint
from firstrung.operators.ranking import top_n_per_group
from firstrung.plans.reports.periods import Period, explode_periods, with_month_span
from firstrung.plans.reports.statistics import PAY_COLUMN
from firstrung.rules import MIN_POSTINGS, TOP_SKILLS

TREND_MONTHS = 6


def skill_frequencies(rows: DataFrame) -> DataFrame:
    """Count mentions per role and skill as ``freq``, including duplicate rows and repeats within a list.

    If ``skills`` is still a bracketed CSV string, it is split the same way as in CSV-based reports.
    """
    skills = (
        split_list_text("skills")
        if dict(rows.dtypes)["skills"] == "string"
        else col("skills")
    )
    mentions = rows.select("role", explode(skills).alias("skill")).filter(
        col("skill").isNotNull()
    )
    return mentions.groupBy("role", "skill").agg(count("*").alias("freq"))


def top_skill_lists(frequencies: DataFrame, top_n: int = TOP_SKILLS) -> DataFrame:
    """Return each role's ``top_skills`` array, by descending frequency with ties in code-point order."""
    top_skills = top_n_per_group(
        frequencies, ["role"], [desc("freq"), "skill"], top_n, "rank"
    )
    ranked = sort_array(collect_list(struct("rank", "skill")))
    return top_skills.groupBy("role").agg(ranked["skill"].alias("top_skills"))


def top_skills_text(frequencies: DataFrame) -> DataFrame:
    """Return each role's ``top_5_skills`` as the comma-separated string shown in reports."""
    return top_skill_lists(frequencies).select(
        "role", concat_ws(", ", "top_skills").alias("top_5_skills")
    )


def _aggregate_skills_with_totals(
    postings: DataFrame, keys: Sequence[str], /, **measures: Column
) -> tuple[DataFrame, DataFrame]:
    """Aggregate ``measures`` per group and skill, and as group totals prefixed with ``all_``.

    Both are computed in one pass by appending a null skill to each posting as a sentinel for the total.
    """
    skills_with_sentinel = array_append(
        distinct_elements(coalesce("skills", array())), lit(None).cast("string")
    )
    aggregated = checkpoint(
        postings.withColumn("skill", explode(skills_with_sentinel))
        .groupBy(*keys, "skill")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    is_total = col("skill").isNull()
    group_totals = aggregated.filter(is_total).select(
        *keys, *(col(name).alias(f"all_{name}") for name in measures)
    )
    return aggregated.filter(~is_total), group_totals


def top_skills_by_period(
    rows: DataFrame,
    periods: Sequence[Period],
    top_n: int = TOP_SKILLS,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Return the top skills by posting count per role and timeframe, with their share of postings."""
    keys = ["timeframe", "role"]
    postings = (
        with_month_span(rows)
        .select("uuid", "role", "skills", "first_month", "last_month")
        .distinct()
    )
    skill_counts, group_totals = _aggregate_skills_with_totals(
        explode_periods(postings, periods), keys, posting_count=count("*")
    )
    top_skills = top_n_per_group(
        skill_counts, keys, [desc("posting_count"), "skill"], top_n, "skill_rank"
    )
    share = col("posting_count") / col("all_posting_count")
    return top_skills.join(
        group_totals.filter(col("all_posting_count") >= min_postings), keys
    ).select(
        *keys, "skill_rank", "skill", "posting_count", share.alias("posting_share")
    )


def top_skills_by_lift(
    rows: DataFrame, top_n: int = TOP_SKILLS, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return each role's top skills by ``lift``: share within the role divided by overall share."""
    skill_counts, role_totals = _aggregate_skills_with_totals(
        rows.select("uuid", "role", "skills").distinct(),
        ["role"],
        posting_count=count("*"),
    )
    overall_counts = skill_counts.groupBy("skill").agg(
        F.sum("posting_count").alias("overall_count")
    )
    frequent_skills = lookup_join(
        skill_counts.filter(col("posting_count") >= min_postings),
        overall_counts,
        ["skill"],
    )
    # Within a role, sorting by this ratio is equivalent to sorting by lift. Its 25 decimal places
    # distinguish any two ratios of counts up to 10**12, which a double cannot.
    concentration = col("posting_count").cast("decimal(25,12)") / col(
        "overall_count"
    ).cast("decimal(13,0)")
    order_by = [concentration.desc(), desc("posting_count"), "skill"]
    total_postings = role_totals.select(F.sum("all_posting_count")).scalar()
    lift = (col("posting_count") / col("all_posting_count")) / (
        col("overall_count") / total_postings
    )
    return (
        top_n_per_group(frequent_skills, ["role"], order_by, top_n, "skill_rank")
        .join(role_totals, "role")
        .select("role", "skill_rank", "skill", "posting_count", lift.alias("lift"))
    )


def year_on_year_demand(
    rows: DataFrame,
    as_of: date,
    months: int = TREND_MONTHS,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Compare skill demand per category in the last ``months`` with the same months a year earlier.

    ``share_ratio`` compares shares of the category's postings, which normalises for overall growth.
    """
    age_months = date_to_month_number(as_of) - month_number(col("posted_date"))
    is_recent = age_months.between(0, months - 1)
    is_prior_year = age_months.between(12, months + 11)
    postings = (
        rows.filter(is_recent | is_prior_year).groupBy(
            "uuid",
            "category",
            is_recent.alias("recent"),
            is_prior_year.alias("earlier"),
        )
        # A posting has one row per role in its title, and those rows may list different skills.
        .agg(flatten(collect_set("skills")).alias("skills"))
    )
    skill_counts, category_totals = _aggregate_skills_with_totals(
        postings,
        ["category"],
        recent_count=count_if("recent"),
        earlier_count=count_if("earlier"),
    )
    shares = (
        try_divide(name, f"all_{name}") for name in ("recent_count", "earlier_count")
    )
    frequent_skills = skill_counts.filter(
        greatest("recent_count", "earlier_count") >= min_postings
    )
    return lookup_join(frequent_skills, category_totals, ["category"]).select(
        *skill_counts.columns, try_divide(*shares).alias("share_ratio")
    )


def pay_premium(rows: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Compare a role's mean pay with and without each skill, deriving the latter from the role totals."""
    postings = rows.select("uuid", "role", "skills", PAY_COLUMN).distinct()
    skill_totals, role_totals = _aggregate_skills_with_totals(
        postings,
        ["role"],
        postings=count("*"),
        pay=F.sum(col(PAY_COLUMN).cast("double")),
    )
    without_count = col("all_postings") - col("postings")
    return (
        lookup_join(
            skill_totals.filter(col("postings") >= min_postings), role_totals, ["role"]
        )
        .filter(without_count >= min_postings)
        .select(
            "role",
            "skill",
            col("postings").alias("with_count"),
            without_count.alias("without_count"),
            (col("pay") / col("postings")).alias("avg_with"),
            try_divide(col("all_pay") - col("pay"), without_count).alias("avg_without"),
        )
        .withColumn("pay_ratio", try_divide("avg_with", "avg_without"))
    )
