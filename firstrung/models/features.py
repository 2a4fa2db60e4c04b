"""Represent a posting as tokens such as ``skill=Filing`` and hash them into a feature vector.

Feature hashing needs no vocabulary, so model size is independent of the data, and unseen words,
nulls and empty arrays need no special handling.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from firstrung.functions.lists import distinct_elements

DIMENSIONS = 1 << 16


def token(name: str, *values: Column | str) -> Column:
    """Return a single-token array for the feature cross of ``values``, encoding null as an empty string."""
    cols = (F.col(value) if isinstance(value, str) else value for value in values)
    return array(
        concat_ws(
            "=", lit(name), *(coalesce(col.cast("string"), lit("")) for col in cols)
        )
    )


def list_tokens(name: str, array_col: Column | str) -> Column:
    """Return one token for each distinct non-null element of an array column."""
    tokens = transform(
        distinct_elements(array_col), lambda element: concat(lit(f"{name}="), element)
    )
    return coalesce(tokens, array())


def title_tokens() -> Column:
    """Tokenize the full raw title into lowercase words and symbols, normalizing every number to ``0``."""
    text = regexp_replace(lower("title"), r"\d+", "0")
    return list_tokens("word", regexp_extract_all(text, lit(r"[a-z]+|\S"), 0))


def log_band(amount: Column | str, buckets_per_doubling: float) -> Column:
    """Return the log-scale bucket of an amount, or null if the amount is not positive."""
    return floor(log2(amount) * buckets_per_doubling)


def with_features(
    df: DataFrame, *token_cols: Column, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add a binary ``features`` vector of the hashed tokens."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=dimensions, binary=True
    )
    return hashing_tf.transform(df.withColumn("tokens", concat(*token_cols))).drop(
        "tokens"
    )
