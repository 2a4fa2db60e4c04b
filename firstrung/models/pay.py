"""Train a pay model on junior postings and predict pay for the most recent ones."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    split,
    trunc,
)

from firstrung.models.features import list_tokens, token, with_features
from firstrung.models.training import (
    fit_and_save,
    repartition_deterministically,
    report_metrics,
)
from firstrung.operators.lineage import checkpoint
from firstrung.operators.quantiles import WEIGHT, quantiles
from firstrung.plans.reports.statistics import PAY_COLUMN
from firstrung.sources.workspace import Workspace

# A row with this log-pay residual in the first fit gets half weight in the second fit.
HALF_WEIGHT_RESIDUAL = 0.25

_INPUT_COLUMNS = (
    "role",
    "position",
    "category",
    "employment_types",
    "skills",
    "posted_date",
)


def predict_pay(df: DataFrame, workspace: Workspace, cutoff: date) -> DataFrame:
    """Compute ``predicted_midpoint`` for each role posted on or after ``cutoff``, training on earlier ones.

    The model is a ridge regression on log pay. Features include both the full role and its words, so
    the model generalizes to unseen roles. It is fitted twice on all earlier rows, with the second fit
    downweighting rows that had large residuals in the first. Outliers such as annual pay entered as
    monthly therefore have little influence, while roles that really pay well keep their full weight.
    """
    postings = checkpoint(df.select("uuid", *_INPUT_COLUMNS, PAY_COLUMN).distinct())
    is_before_cutoff = col("posted_date") < lit(cutoff)
    history = postings.filter(is_before_cutoff)
    test_df = postings.filter(~is_before_cutoff)
    counts = history.groupBy(PAY_COLUMN).agg(
        count("*").alias(WEIGHT), F.max("posted_date").alias("last_day")
    )
    summary_aggs = F.sum(WEIGHT).alias("rows"), F.max("last_day").alias("last_day")
    median, train_count, max_date = quantiles(
        counts, [], PAY_COLUMN, {"median": 0.5}, *summary_aggs
    ).first()
    if not train_count:
        # Add a placeholder row so the model is defined even without training data.
        history = history.unionByName(
            df.sparkSession.range(1).select(lit("").alias("uuid")),
            allowMissingColumns=True,
        )
        median, train_count, max_date = 0.0, 1, cutoff

    features_df = _with_pay_features(
        repartition_deterministically(history, ["uuid", "role"], train_count), max_date
    )
    train_df = checkpoint(
        features_df.select("features", ln(greatest(PAY_COLUMN, lit(1))).alias("label"))
    )
    estimator = LinearRegression(regParam=0.1, maxIter=15, solver="l-bfgs")
    residual = (col("label") - col("prediction")) / HALF_WEIGHT_RESIDUAL
    initial_predictions = estimator.fit(train_df).transform(train_df)
    weighted = initial_predictions.select(
        "features", "label", (1 / (1 + residual**2)).alias(WEIGHT)
    )
    model = fit_and_save(estimator.setWeightCol(WEIGHT), weighted, workspace, "pay")
    predictions = checkpoint(
        model.transform(_with_pay_features(test_df, max_date)).select(
            "uuid", "role", PAY_COLUMN, exp("prediction").alias("predicted_midpoint")
        )
    )
    report_metrics(_median_errors(predictions, median), workspace, "pay")
    return predictions


def _with_pay_features(postings: DataFrame, max_date: date) -> DataFrame:
    """Add features, capping dates at ``max_date`` so later postings use that quarter's pay level."""
    return with_features(
        postings,
        token("role", "role"),
        list_tokens("word", split("role", " ")),
        token("position", "position"),
        token("category", "category"),
        list_tokens("employment", "employment_types"),
        list_tokens("skill", "skills"),
        token("quarter", trunc(least("posted_date", lit(max_date)), "quarter")),
    )


def _median_errors(predictions: DataFrame, baseline: float) -> DataFrame:
    """Compute the median absolute error of the model and of a constant ``baseline`` prediction."""
    return predictions.agg(
        count("*").alias("held_out"),
        percentile_approx(
            F.abs(col(PAY_COLUMN) - col("predicted_midpoint")), 0.5
        ).alias("median_error"),
        percentile_approx(F.abs(col(PAY_COLUMN) - baseline), 0.5).alias(
            "baseline_median_error"
        ),
    )
