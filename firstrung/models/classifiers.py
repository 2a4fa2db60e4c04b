"""Category, junior-level and scam classifiers for master postings."""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, concat, count, try_divide, when

from firstrung.models import naive_bayes
from firstrung.models.features import (
    list_tokens,
    log_band,
    title_tokens,
    token,
    with_features,
)
from firstrung.models.training import (
    fit_and_save,
    repartition_deterministically,
    is_held_out,
    report_metrics,
)
from firstrung.operators.lineage import checkpoint
from firstrung.plans.cleaning.postings import is_junior
from firstrung.plans.ingest.reviews import deciding_reviews
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.sources.workspace import Workspace


def predict_categories(master: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute ``predicted_category`` from title and skills for uncategorized or held-out postings."""
    is_training = col("category").isNotNull() & ~is_held_out()
    tokens = concat(title_tokens(), list_tokens("skill", "skills")).alias("tokens")
    weights = naive_bayes.fit(
        master.filter(is_training).select(col("category").alias("label"), tokens)
    )
    model_path = workspace.model("category").publish(
        lambda version: weights.write.parquet(version.path)
    )
    model = workspace.spark.read.schema(weights.schema).parquet(model_path)
    scoring_df = master.filter(~is_training).select("uuid", "category", tokens)
    predictions = checkpoint(
        naive_bayes.predict(scoring_df, model).withColumnRenamed(
            "label", "predicted_category"
        )
    )
    is_correct = (col("category") == col("predicted_category")).cast("double")
    metrics = predictions.agg(
        count(is_correct).alias("held_out"), avg(is_correct).alias("accuracy")
    )
    report_metrics(metrics, workspace, "category")
    return predictions


def score_junior_level(
    master: DataFrame, workspace: Workspace, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each posting's ``junior_score`` from title, skills, category and pay, not its stated level."""
    features_df = with_features(
        master.withColumn("stated_junior", is_junior(rules)),
        title_tokens(),
        list_tokens("skill", "skills"),
        token("category", "category"),
        token("minimum", "salary_type", log_band("salary_minimum", 4)),
        token("maximum", "salary_type", log_band("salary_maximum", 4)),
    )
    estimator = LogisticRegression(regParam=1e-3, standardization=False, maxIter=30)
    return _fit_and_score_binary(
        features_df,
        "stated_junior",
        "junior_score",
        estimator,
        workspace,
        "junior_level",
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``is_scam`` from each posting's latest review that has a verdict."""
    return deciding_reviews(reviews).select("uuid", "is_scam")


def score_scams(
    master: DataFrame, reviews: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute each posting's ``scam_score`` with a model trained on moderator verdicts.

    The model uses the raw title because cleaning strips the slogans and symbols that indicate a
    scam. Other signals are high pay for the level, wide pay ranges and few listed skills.
    """
    features_df = with_features(
        master.join(get_latest_verdicts(reviews), "uuid", "left"),
        title_tokens(),
        list_tokens("employment", "employment_types"),
        token("category", "category"),
        token("skills", log_band(array_size("skills"), 3)),
        token("pay", "position", "salary_type", log_band("salary_maximum", 3)),
        token("range", log_band(try_divide("salary_maximum", "salary_minimum"), 8)),
    )
    return _fit_and_score_binary(
        features_df,
        "is_scam",
        "scam_score",
        NaiveBayes(smoothing=0.3),
        workspace,
        "scam",
    )


def _fit_and_score_binary(
    features_df: DataFrame,
    label_col: str,
    score_col: str,
    estimator: Estimator,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    """Fit a binary classifier on labeled postings that are not held out, then score every posting."""
    postings = checkpoint(
        features_df.select(
            "uuid", label_col, is_held_out().alias("held_out"), "features"
        )
    )
    label = col(label_col).cast("double").alias("label")
    examples = postings.filter(col(label_col).isNotNull() & ~col("held_out")).select(
        "uuid", label, "features"
    )
    # Add one placeholder example per class so the model is defined even if one or both classes are missing.
    placeholders = workspace.spark.range(2, numPartitions=1).select(
        col("id").cast("string"), col("id").cast("double")
    )
    train_df = examples.union(
        with_features(placeholders.toDF("uuid", "label"), token("blank"))
    )
    model = fit_and_save(
        estimator,
        repartition_deterministically(train_df, ["uuid"], examples.count()),
        workspace,
        name,
    )
    positive_probability = vector_to_array("probability")[1]
    scored = model.transform(postings).select(
        "uuid", label_col, "held_out", positive_probability.alias(score_col)
    )

    test_df = checkpoint(
        scored.filter(col(label_col).isNotNull() & col("held_out")).select(
            label, score_col
        )
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(test_df)
    has_both_classes = F.min("label") < F.max("label")
    metrics = test_df.agg(
        count("*").alias("held_out"),
        when(has_both_classes, auc).alias("area_under_roc"),
    )
    report_metrics(metrics, workspace, name)
    return scored
