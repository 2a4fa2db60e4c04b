"""Shared model utilities: the holdout split, reproducible training, persistence and metrics reporting."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from firstrung.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Postings whose uuid ends in one of these are excluded from training and used for evaluation.
HELD_OUT_SUFFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    """Return whether a posting is in the holdout set, the 3/16 of postings excluded from training."""
    return substring("uuid", -1, 1).isin(*HELD_OUT_SUFFIXES)


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by a unique ``key``, so the result is independent of the input partitioning.

    MLlib samples rows and sums floats per partition, so the same postings in a different file
    layout would otherwise produce a different model.
    """
    num_partitions = max(
        1, min(math.ceil(row_count / 25_000), 64), math.ceil(row_count / 500_000)
    )
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, workspace: Workspace, name: str
) -> Model:
    """Fit a model, publish it in the workspace and return the saved copy."""
    model = estimator.fit(train_df)
    return type(model).load(
        workspace.model(name).publish(lambda version: model.save(version.path))
    )


def report_metrics(metrics: DataFrame, workspace: Workspace, name: str) -> None:
    """Save and log a single row of evaluation metrics for a model."""
    saved_metrics = workspace.model_quality(name).write(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("Quality of the %s model: %s", name, saved_metrics.read().first())
