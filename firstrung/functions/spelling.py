"""Join keys for fuzzy matching strings that differ by one typo, without pairwise comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    when,
)

# In shorter strings, a single-character edit too often produces a different word.
MIN_TYPO_LENGTH = 8


def normalize_spelling(text: Column | str) -> Column:
    """Keep only ASCII letters and "+", and convert to lowercase."""
    return lower(regexp_replace(text, "[^A-Za-z+]+", ""))


def typo_pattern_indices(normalized: Column) -> Column:
    """Return the typo pattern indices for a normalised string, or null if it is too short."""
    return when(
        length(normalized) >= MIN_TYPO_LENGTH, sequence(lit(0), 2 * length(normalized))
    )


def build_typo_pattern(normalized: Column, index: Column) -> Column:
    """Insert a wildcard between characters (even index) or replace a character with one (odd index).

    Two distinct strings share a pattern if and only if their edit distance is 1 (one insertion,
    deletion or substitution). At most 28 normalised strings match a pattern: one per allowed
    character, and one with the wildcard omitted. Long patterns are replaced by their SHA-256 hash,
    so that the total size of a string's patterns is linear in its length.
    """
    pattern = overlay(normalized, lit("?"), shiftright(index, 1) + 1, index % 2)
    return when(octet_length(pattern) > 64, sha2(pattern, 256)).otherwise(pattern)
