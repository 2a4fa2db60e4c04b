"""Expose the models as named queries.

Each query trains on the input tables in ``data_dir`` and returns its predictions. Pass ``root`` to
save the model and its metrics in a persistent workspace.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.models import classifiers, demand, pay, segments, suggestions
from firstrung.sources.tables import read_table
from firstrung.sources.workspace import Workspace

# The first date of the pay predictions, and the first month of the demand forecast.
PRICING_START = date(2026, 1, 1)
FORECAST_START = date(2026, 2, 1)


def pay_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = PRICING_START,
) -> DataFrame:
    """Return predicted and advertised pay for recent postings, using a model trained on earlier ones."""
    return pay.predict_pay(
        read_table(spark, data_dir, "role_postings"), Workspace(spark, root), since
    )


def category_fill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Impute missing categories for postings that cleaning would otherwise drop as incomplete."""
    return classifiers.predict_categories(
        read_table(spark, data_dir, "job_master"), Workspace(spark, root)
    )


def junior_level_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score how likely each posting is to be junior, using features other than its stated level."""
    return classifiers.score_junior_level(
        read_table(spark, data_dir, "job_master"), Workspace(spark, root)
    )


def scam_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score how closely each posting resembles those that moderators flagged as scams."""
    master, reviews = (
        read_table(spark, data_dir, name) for name in ("job_master", "posting_reviews")
    )
    return classifiers.score_scams(master, reviews, Workspace(spark, root))


def posting_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster postings into twenty market segments by required skills."""
    return segments.segment_postings(
        read_table(spark, data_dir, "job_master"), Workspace(spark, root)
    )


def skill_suggestions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Suggest five additional skills for each posting, based on similar postings."""
    return suggestions.suggest_skills(
        read_table(spark, data_dir, "job_master"), Workspace(spark, root)
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual posting counts per category for the next quarter."""
    return demand.forecast_demand(
        read_table(spark, data_dir, "role_postings"), Workspace(spark, root), since
    )
