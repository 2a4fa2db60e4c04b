"""Filter out documents with high perplexity under a language model trained on trusted text.

Typical perplexity depends on the language and on how much trusted text it has, so each language's
threshold is derived from a quantile of its own documents. The quantile alone would reject a fixed
fraction of even a clean corpus, so the threshold is set a margin above it.

Duplicates would bias the quantile: duplicated junk would raise it until all junk passes, and near
duplicates of trusted text would lower it until clean text fails. The quantile is therefore computed
on deduplicated texts, excluding those that the model has memorized.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    percentile,
    posexplode,
)

from firstrung.llm import kneser_ney
from firstrung.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    key_columns,
    key_to_doc_id,
)
from firstrung.llm.scratch import temporary_tables, store
from firstrung.llm.word_blocks import SKETCH_BANDS
from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import first_per_key


@dataclass(frozen=True)
class PerplexityRules:
    """N-gram order and threshold settings. The threshold is ``margin`` times a language's perplexity ``quantile``.

    A margin of 1 keeps only that fraction of each language's distinct texts, e.g. the best third.
    """

    order: int = 3
    quantile: float = 0.7
    margin: float = 20.0


def evaluate_perplexity(
    docs: DataFrame, trusted: DataFrame, rules: PerplexityRules = PerplexityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` flag.

    The model is trained on all of ``trusted``. Those texts count as memorized, as does any text with
    fewer than half the unseen n-grams expected of a new text. Quantiles are computed on the remaining
    texts, after removing exact duplicates and the near duplicates that MinHash detects. Every row is
    evaluated, whether or not it contributed to a quantile. The threshold is inclusive. A language
    with only memorized texts has a null threshold, and all its rows are kept.

    Null text is treated as empty, so only its end-of-text token is scored. A null ``lang`` is a separate
    language. Duplicate rows and null ids are scored normally, and other columns are ignored. Without
    trusted text, all words are unseen and equally likely. Empty input gives an empty result.
    """
    flagged = _score_and_flag(docs, trusted, rules)
    return flagged.select(
        key_to_doc_id().alias("doc_id"),
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "kept",
    )


def filter_by_perplexity(
    docs: DataFrame, trusted: DataFrame, rules: PerplexityRules = PerplexityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_perplexity`, unchanged."""
    passing_keys = store(
        _score_and_flag(docs, trusted, rules).filter("kept").select(*DOCUMENT_KEY)
    )
    return join_document_results(docs, passing_keys, "left_semi").select("doc.*")


def _score_and_flag(
    docs: DataFrame, trusted: DataFrame, rules: PerplexityRules
) -> DataFrame:
    with temporary_tables(docs.sparkSession) as store_temp:
        model = kneser_ney.train(trusted, rules.order, store_temp)
        scores = kneser_ney.compute_perplexities(docs, model, [*key_columns(), "lang"])
        # Quantize log perplexity to 0.001 so each task's partial aggregate is a few thousand counts per language.
        baseline = exp(
            percentile(ceil(1000 * log("perplexity")), rules.quantile) / 1000
        )
        deduplicated = _deduplicate_by_sketch(_exclude_memorized(scores, model))
        thresholds = store(
            deduplicated.groupBy("lang").agg(
                (rules.margin * baseline).alias("threshold")
            )
        )
    is_kept = coalesce(col("perplexity") <= col("threshold"), lit(True))
    return lookup_join(scores, thresholds, ["lang"], "left").withColumn("kept", is_kept)


def _exclude_memorized(
    scores: DataFrame, model: kneser_ney.KneserNeyModel
) -> DataFrame:
    """Drop memorized texts. The cutoff is model-specific, as a large model has seen most n-grams of any clean text."""
    novel = scores.filter(col("n_unseen") >= floor(model.novelty * col("n_tokens") / 2))
    return lookup_join(novel, model.learnt, ["checksum"], "left_anti")


def _deduplicate_by_sketch(scores: DataFrame) -> DataFrame:
    """Return one row per text that ranks first in every band of its MinHash sketch, within its language."""
    text_key = ["checksum", "perplexity"]
    bands = scores.select(
        "lang", *text_key, posexplode("sketch").alias("band", "value")
    )
    first_per_bucket = first_per_key(bands, ["lang", "band", "value"], text_key)
    return (
        first_per_bucket.groupBy("lang", *text_key)
        .count()
        .filter(col("count") == SKETCH_BANDS)
    )
