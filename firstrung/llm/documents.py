"""Shared helpers for corpus operators: text cleanup, word splitting and joining results to documents.

A document table has ``doc_id`` and ``text`` columns and may have others. The two form a composite
key: rows that match on both are duplicates and get the same result, while rows with a shared or
null id are distinguished by their text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["id", "checksum"]

# Replaces null ids. As the largest long value, it sorts after all other ids.
_NULL_ID_SENTINEL = 2**63 - 1

# Maximum number of 64-bit cells in the ``filter_by_doc_ids`` bitmap.
_BITMAP_SIZE = 1 << 18


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array function uses it per element."""
    return transform(array(value), lambda x: body(x))[0]


def checksum() -> Column:
    """Return a 64-bit hash of the document's text."""
    return xxhash64(sanitize_text()).alias("checksum")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are never null."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("id"), checksum()]


def key_to_doc_id(column: str = "id") -> Column:
    """Convert a key's id back to a ``doc_id``, mapping the sentinel to null."""
    return nullif(col(column), lit(_NULL_ID_SENTINEL))


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to ``results`` that have one row per ``DOCUMENT_KEY``, or per ``id`` if they lack a checksum.

    Document columns are nested in a ``doc`` struct to avoid name collisions.
    The narrow results are the build side of a shuffle hash join, which avoids sorting the texts.
    """
    join_keys = [name for name in DOCUMENT_KEY if name in results.columns]
    return docs.select(struct("*").alias("doc"), *key_columns()).join(
        results.hint("shuffle_hash"), join_keys, how
    )


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which may be arbitrarily large.

    A fixed-size broadcast bitmap filters out most non-matching documents during the scan, so the
    exact join shuffles little more than the matching texts.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    cell = pmod(id_hash, lit(_BITMAP_SIZE)).alias("cell")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(id_hash, 58).cast("int")
    )
    bitmap = ids.groupBy(cell).agg(bit_or(bit_mask).alias("bits"))
    candidates = docs.select(struct("*").alias("doc"), "doc_id", cell).join(
        broadcast(bitmap), "cell"
    )
    candidates = candidates.filter(col("bits").bitwiseAND(bit_mask) != 0)
    # Use an inner join: Spark would push a semi-join below the bitmap filter and shuffle every text.
    return candidates.join(
        ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
    ).select("doc.*")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a ``quality`` of 1 in ``labels``."""
    return filter_by_doc_ids(docs, labels.filter(col("quality") == 1))
