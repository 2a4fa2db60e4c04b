"""Remove passages that already occur earlier in a corpus.

Every fixed-size window of words gets a Rabin-Karp hash. Windows are shuffled by hash, and all but
the first occurrence are marked as duplicates. Each document's duplicate windows are merged into
maximal intervals, which are removed from its text.

Each block of documents is deduplicated locally and sends only the first occurrence of a window to
that window's shard, so a passage shared by millions of documents adds one record per block there.

Two windows are treated as equal if they have the same 64-bit hash and fall in the same block or,
by a second hash, the same shard. Both hold a bounded number of windows, so the collision
probability for a given window stays near 1e-13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firstrung.llm.blocks import block_slices, list_view, run_offsets
from firstrung.llm.documents import (
    WHITESPACE_PATTERN,
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_document_results,
    key_columns,
    let,
    sanitize_text,
    words,
)
from firstrung.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    apply_by_address,
    hash_to_addresses,
    compute_shard_count,
    unpack_all,
)
from firstrung.llm.scratch import store

# Odd bases for the two rolling hashes: one identifies a window, the other selects its shard.
_IDENTITY_BASE = 0xD1342543DE82EF95
_SHARD_BASE = 0xAF251AF3B0F025B5

_BLOCK_WORDS = 1 << 19
_SHARD_TEXT_BYTES = 6 << 20

# Sentinel hash for a window already identified as a duplicate within its block.
_KNOWN_REPEAT = 0


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` intervals and remaining ``text``.

    A word is removed if it lies in a run of ``window`` words that also occurs earlier, either in a
    document with a smaller id or in the same document. Duplicates are detected in the original
    text, before any removal. Intervals are zero-based word offsets with an exclusive ``end``.
    Remaining words keep their trailing whitespace. Texts with nothing to remove, including nulls
    and texts shorter than the window, are returned unchanged.

    Rows with the same id and text count as one document, not as duplicates of each other. Null ids
    sort last, and texts that share an id are ordered by checksum. Other columns are ignored, and
    empty input produces empty output.
    """
    lengths = transform("removed", lambda interval: interval["end"] - interval["start"])
    return _with_intervals(docs, window).select(
        "doc.doc_id",
        regexp_count(sanitize_text("doc.text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        aggregate(lengths, lit(0).cast("long"), lambda acc, length: acc + length).alias(
            "n_removed"
        ),
        "removed",
        _remaining_text().alias("text"),
    )


def apply_substring_dedup(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate text as in :func:`remove_duplicate_substrings`, keeping all columns and dropping emptied documents."""
    deduped = _with_intervals(docs, window).select(
        "doc", "removed", explode(array(_remaining_text())).alias("rest")
    )
    retained = deduped.where((size("removed") == 0) | (col("rest") != ""))
    return retained.select(
        col("doc").withField("text", col("rest")).alias("doc")
    ).select("doc.*")


def find_removal_intervals(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and ``removed`` intervals of each document with duplicate windows.

    The key is shuffled with every window, so it includes the checksum only if ids are not unique.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    keyed = docs.select(*key_columns(), sanitize_text().alias("text"))
    text_bytes, has_unique_ids = keyed.agg(
        F.sum(octet_length("text")), count_distinct("id") == count("*")
    ).first()
    key = ["id"] if has_unique_ids else DOCUMENT_KEY
    route = ShuffleRouter(
        compute_shard_count(docs.sparkSession, text_bytes or 0, _SHARD_TEXT_BYTES)
    )
    # Sort by key so a block's first occurrence is its earliest, and task retries produce the same blocks.
    ordered = keyed.select(*key, "text").sortWithinPartitions(*key)
    hashed = ordered.select(
        *key, transform(words(col("text")), lambda word: xxhash64(word)).alias("words")
    )
    windows = route.deliver(
        hashed.mapInArrow(
            partial(_emit_window_hashes, key=key, window=window, route=route),
            PAYLOAD_SCHEMA,
        )
    )
    duplicates = route.deliver(
        apply_by_address(
            windows, partial(_emit_duplicate_windows, route=route), PAYLOAD_SCHEMA
        )
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in key),
            "removed array<struct<start: int, end: int>>",
        ]
    )
    return store(
        apply_by_address(
            duplicates, partial(_merge_intervals, key=key, window=window), schema
        )
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash in ``base`` of every run of ``window`` consecutive values.

    The arithmetic is modulo 2**64, where an odd base is invertible. Each hash is then derived from
    a difference of two prefix sums, so the cost does not depend on the window size.
    """
    powers = np.full(len(values), base, np.uint64).cumprod()
    inverse_powers = np.full(len(values), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (values.view(np.uint64) * inverse_powers).cumsum()]
    )
    return ((prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]).view(
        np.int64
    )


def _emit_window_hashes(
    batches: Iterator[pa.RecordBatch], key: list[str], window: int, route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Emit a (shard, hash, document key, start offset) record for each window."""
    for batch in batches:
        for rows in block_slices(list_view(batch["words"])[1], _BLOCK_WORDS):
            block = batch[rows]
            block = block.take(
                run_offsets(*(block[name].to_numpy() for name in key))[:-1]
            )
            values, offsets = list_view(block["words"])
            doc_indices = np.repeat(np.arange(len(block)), np.diff(offsets))
            starts = np.flatnonzero(
                np.arange(len(values)) + window <= offsets[doc_indices + 1]
            )
            doc_indices = doc_indices[starts]
            keys = [block[name].to_numpy()[doc_indices] for name in key]
            hashes = rolling_hashes(values, window, _IDENTITY_BASE)[starts]
            is_duplicate = pd.Index(hashes).duplicated()
            # Known duplicates need no further comparison, so they can be sharded by document key.
            shard_keys = np.where(
                is_duplicate,
                sum(keys),
                rolling_hashes(values, window, _SHARD_BASE)[starts],
            )
            hashes[is_duplicate] = _KNOWN_REPEAT
            records = np.stack(
                [
                    hash_to_addresses(shard_keys, route.addresses),
                    hashes,
                    *keys,
                    starts - offsets[doc_indices],
                ]
            )
            yield from route.send(records).to_batches()


def _emit_duplicate_windows(shard: pa.Table, route: ShuffleRouter) -> pa.Table:
    """Emit every window except the first occurrence of each hash, routed by document key."""
    records = unpack_all(shard["parcel"])[1:]
    is_known_duplicate = records[0] == _KNOWN_REPEAT
    candidates = records[
        :, pd.Index(records[0]).duplicated(keep=False) & ~is_known_duplicate
    ]
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    candidates = candidates[:, run_offsets(*candidates)[:-1]]
    new_duplicates = np.delete(candidates, run_offsets(candidates[0])[:-1], axis=1)
    duplicates = np.concatenate(
        [new_duplicates[1:], records[1:, is_known_duplicate]], axis=1
    )
    duplicates = duplicates[:, np.lexsort(duplicates[::-1])]
    return route.send(
        np.vstack(
            [
                hash_to_addresses(duplicates[:-1].sum(axis=0), route.addresses),
                duplicates,
            ]
        )
    )


def _merge_intervals(rows: pa.Table, key: list[str], window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    duplicates = unpack_all(rows["parcel"])[1:]
    *keys, starts = duplicates[:, np.lexsort(duplicates[::-1])]
    interval_offsets = run_offsets(
        *keys, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    bounds = [starts[interval_offsets[:-1]], starts[interval_offsets[1:] - 1] + window]
    intervals = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    interval_keys = [column[interval_offsets[:-1]] for column in keys]
    doc_offsets = run_offsets(*interval_keys)
    removed = pa.ListArray.from_arrays(pa.array(doc_offsets, pa.int32()), intervals)
    return pa.table(
        [*(column[doc_offsets[:-1]] for column in interval_keys), removed],
        [*key, "removed"],
    )


def _with_intervals(docs: DataFrame, window: int) -> DataFrame:
    joined = join_document_results(docs, find_removal_intervals(docs, window), "left")
    return joined.select("doc", coalesce("removed", array()).alias("removed"))


def _remaining_text() -> Column:
    def concat_retained_spans(tokens: Column) -> Column:
        starts = concat(array(lit(0)), col("removed.end"))
        ends = concat(col("removed.start"), array(size(tokens)))
        spans = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return concat_ws("", flatten(spans))

    tokens = regexp_extract_all(
        sanitize_text("doc.text"), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return when(size("removed") == 0, col("doc.text")).otherwise(
        let(tokens, concat_retained_spans)
    )
