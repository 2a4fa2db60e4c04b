"""Multinomial naive Bayes stored as a table, supporting any number of labels and tokens.

The model has one row per observed (token, label) pair, and scoring is a join against it.
Weights are fixed-point integers, so their sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    lit,
    log,
    min_by,
    size,
    struct,
    when,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import stage

# Sentinel token appended to every example, so its counts equal the label frequencies.
_PRIOR_TOKEN = ""


def fit(train_df: DataFrame, smoothing: float = 0.05) -> DataFrame:
    """Fit model weights on rows with a ``label`` and a ``tokens`` array of non-empty strings.

    A label's score is its ``prior``, plus ``unseen`` per token, plus the ``gain`` of each token observed
    with that label. The most frequent label matches every row, so there is always a fallback candidate.
    """
    exploded = train_df.select("label", _explode_tokens())
    counts = stage(exploded.groupBy("token", "label").count())
    is_feature = col("token") != _PRIOR_TOKEN
    count = col("count")
    vocab_size = counts.select("token").distinct().count()
    label_weights = counts.groupBy("label").agg(
        _log_weight(F.max(count)).alias("prior"),
        _log_weight(
            smoothing / (F.sum(count) - F.max(count) + smoothing * vocab_size)
        ).alias("unseen"),
    )
    fallback = (
        counts.filter(~is_feature)
        .orderBy(desc("count"), "label")
        .limit(1)
        .withColumn("count", lit(0))
    )
    gains = (
        counts.filter(is_feature)
        .union(fallback)
        .withColumn("gain", _log_weight(1 + count / smoothing))
    )
    return lookup_join(gains, label_weights, ["label"])


def predict(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return distinct rows with ``tokens`` replaced by the most likely ``label`` (null if the model is empty).

    Candidates are the labels observed with any of the row's tokens. Ties resolve to the smallest label.
    """
    key_cols = [name for name in df.columns if name != "tokens"]
    exploded = df.select(*key_cols, size("tokens").alias("size"), _explode_tokens())
    score = F.max(col("prior") + col("size") * col("unseen")) + F.sum("gain")
    scores = (
        lookup_join(exploded, weights, ["token"], "left")
        .groupBy(*key_cols, "label")
        .agg(score.alias("score"))
    )
    sort_key = when(col("label").isNotNull(), struct(-col("score"), "label"))
    return scores.groupBy(*key_cols).agg(min_by("label", sort_key).alias("label"))


def _explode_tokens() -> Column:
    return explode(array_append("tokens", _PRIOR_TOKEN)).alias("token")


def _log_weight(value: Column) -> Column:
    return F.round(1e6 * log(value)).cast("long")
