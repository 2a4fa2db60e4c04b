"""Quality filtering based on text statistics and a trusted-to-raw log-likelihood ratio.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Unigrams and bigrams are hashed into a fixed number of buckets, one
multinomial is fitted to the trusted texts and one to the raw corpus, and a text's score is their
mean log ratio over its n-grams. A fixed threshold replaces resampling.

Only built-in Spark expressions are used. Fitting shuffles one count per bucket per task, and
scoring requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from firstrung.llm.documents import WORD_PATTERN, let, sanitize_text, words

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation runs are separate tokens, so their weight does not depend on the adjacent word.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Prime multiplier for the bucket of a bigram's first token, making the hash order-sensitive.
_PAIR_MULTIPLIER = 2_654_435_761


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    ``min_log_ratio`` is in nats per n-gram. Text typical of the corpus scores about 0, so the
    default rejects only text that is clearly less likely under the trusted model than the raw one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, buckets: int = 1 << 14, prior: float = 4.0
) -> list[float]:
    """Return each bucket's log ratio of trusted to raw n-gram probability.

    Raw counts use add-one smoothing. Trusted counts are smoothed toward the raw distribution, with
    a weight of ``prior`` n-grams per bucket, so that n-grams missing from a small trusted set are
    not over-penalized. Without trusted text, every log ratio is 0.
    """
    raw_counts = _bucket_counts(raw, buckets)
    trusted_counts = _bucket_counts(trusted, buckets)
    raw_total = sum(raw_counts) + buckets
    trusted_total = sum(trusted_counts)
    prior_weight = prior * buckets
    return [
        math.log(
            (trusted_count * raw_total / (raw_count + 1) + prior_weight)
            / (trusted_total + prior_weight)
        )
        for raw_count, trusted_count in zip(raw_counts, trusted_counts)
    ]


def evaluate_quality(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and pass/fail flags.

    ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` are counts. ``n_dup_lines``
    counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated trigram. ``base_failed`` flags too few words or too many repeated words.
    ``kept`` requires passing those checks and a ``log_ratio`` at or above its threshold.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are evaluated independently,
    including duplicates and null ids, and other columns are ignored. Empty input gives an empty result.
    """
    return _score_and_flag(docs, col("doc_id"), log_ratios, rules).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged, fitting ratios with ``docs`` as the raw corpus."""
    return (
        _score_and_flag(docs, struct("*"), fit_log_ratios(docs, trusted), rules)
        .filter("kept")
        .select("carried.*")
    )


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Return the hash bucket of every token, and of every token paired with its predecessor, if any."""

    def append_bigrams(unigrams: Column) -> Column:
        def hash_bigram(bucket: Column, i: Column) -> Column:
            return (
                coalesce(get(unigrams, i - 1), lit(1)) * _PAIR_MULTIPLIER + bucket
            ) % buckets

        return concat(unigrams, transform(unigrams, hash_bigram))

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: crc32(token) % buckets), append_bigrams)


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    ngrams = docs.select(
        explode(ngram_buckets(sanitize_text(), buckets)).alias("bucket")
    )
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _score_and_flag(
    docs: DataFrame, passthrough: Column, log_ratios: list[float], rules: QualityRules
) -> DataFrame:
    text, all_words = col("text"), col("words")
    tokenized = docs.select(
        passthrough.alias("carried"), sanitize_text().alias("text")
    ).withColumn("words", words(text))
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(all_words, col("windows")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    # Emit the metrics from a generator so they are computed once, however many expressions and filters use them.
    metrics_generator = inline(
        array(struct(*count_cols, _mean_log_ratio(text, log_ratios).alias("log_ratio")))
    )
    metrics = tokenized.withColumn("windows", _hash_windows(all_words)).select(
        "carried", metrics_generator
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return metrics.select(
        "carried",
        *counts,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def _mean_log_ratio(text: Column, log_ratios: list[float]) -> Column:
    # Spark constant-folds this into one array; a literal per bucket would slow down query planning.
    ratio_lookup = split(
        lit(",".join(f"{ratio:.6f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def compute_mean(buckets: Column) -> Column:
        total = aggregate(
            buckets, lit(0.0), lambda acc, bucket: acc + ratio_lookup[bucket]
        )
        return total / greatest(size(buckets), lit(1))

    return let(ngram_buckets(text, len(log_ratios)), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _hash_windows(all_words: Column) -> Column:
    """Encode word trigrams as sorted longs, with the hash in the high 32 bits and the start index in the low 32."""

    def encode_window(first_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(first_word, all_words[start + 1], all_words[start + 2]).cast(
                    "long"
                ),
                32,
            )
            + start
        )

    return sort_array(
        transform(
            F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0))), encode_window
        )
    )


def _count_repeated_words(all_words: Column, hashed_windows: Column) -> Column:
    """Count words in repeated trigrams, finding candidates by hash and comparing their words to rule out collisions."""

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(all_words, start + 1, 3)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    candidates = transform(
        _find_adjacent_duplicates(
            hashed_windows, lambda window: shiftright(window, 32)
        ),
        decode_window,
    )
    duplicates = let(
        sort_array(candidates),
        lambda windows: _find_adjacent_duplicates(
            windows, lambda window: window["phrase"]
        ),
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return (key(element) == key(get(sorted_array, i - 1))) | (
            key(element) == key(get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)
