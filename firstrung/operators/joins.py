"""Joins that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

_KEY = "_lookup_key"
_WORD = "_sieve_word"
_BITS = "_sieve_bits"

# Maximum size of a Bloom filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution splits the
    skewed partition of ``rows`` across tasks, but only if the join has its own shuffles, and a join
    next to an aggregation on the same key reuses that aggregation's shuffle. Wrapping the keys in a
    struct prevents this reuse. It also makes the join null-safe: null keys match each other.
    """
    join_key = struct(*keys).alias(_KEY)
    lookup = table.select(
        join_key, *(name for name in table.columns if name not in keys)
    )
    return rows.select("*", join_key).join(lookup, _KEY, how).drop(_KEY)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may match one of ``keys`` and those that cannot.

    Each key sets two bits of a Bloom filter, which is small enough to broadcast even when the keys are
    not. Only the possible matches then need an exact join. With tens of millions of keys or more, the
    filter saturates and most rows are possible matches.
    """
    digest = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(digest, lit(SIEVE_WORDS)).alias(_WORD)
    positions = (
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias(_BITS))
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), _WORD, "left")
    may_match = coalesce(_BITS, lit(0)).bitwiseAND(mask) == mask
    return joined.filter(may_match).drop(_WORD, _BITS), joined.filter(~may_match).drop(
        _WORD, _BITS
    )


def find_new_rows(batch: DataFrame, stored: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in the much larger ``stored`` table.

    A plain anti-join cannot broadcast its left side and would shuffle every stored key. Finding
    the existing keys with a semi-join first lets a small batch be broadcast to the scan.
    """
    existing_keys = stored.select(*key).join(batch.select(*key), list(key), "left_semi")
    return batch.join(existing_keys, list(key), "left_anti")
