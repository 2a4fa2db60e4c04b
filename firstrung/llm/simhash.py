"""Group near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of l consecutive segments differs in at
most l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018). The shortest chains must match exactly and serve as bucket keys. Longer chains
progressively prune a bucket's candidate pairs before the full Hamming distance is computed.

Fingerprints are deduplicated before the search. A bucket that is still oversized is split
recursively, using a new ring built from the bits that vary among its members. This bounds the size
of every bucket a task processes without losing any matching pair.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from firstrung.llm.blocks import block_slices, list_view
from firstrung.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    key_columns,
    key_to_doc_id,
    let,
    sanitize_text,
    words,
)
from firstrung.llm.scratch import Store, temporary_tables, store
from firstrung.operators.components import with_component
from firstrung.operators.joins import lookup_join

# Number of bucket members that a task compares at a time.
_BLOCK_MEMBERS = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component. ``max_bucket`` has no effect on the result.

    Texts without words, including nulls, get fingerprint 0 and are matched like any other. Rows
    with the same id and text are deduplicated. Null ids sort last. Other columns are ignored, and
    empty input produces empty output.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, max_bucket)
    return grouped.select(
        key_to_doc_id().alias("doc_id"),
        "fingerprint",
        key_to_doc_id("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return one unmodified row per near-duplicate group: the document with the smallest id.

    If that document has several rows, the choice is deterministic, even if other columns differ.
    Nulls and empty input are handled as in :func:`near_duplicate_groups`.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, max_bucket)
    canonical = store(
        grouped.filter(struct(*DOCUMENT_KEY) == col("first")).select(
            *DOCUMENT_KEY, "repeated"
        )
    )
    deduped = join_document_results(
        docs, canonical.filter("NOT repeated"), "left_semi"
    ).select("doc")
    repeated = canonical.filter("repeated")
    if not repeated.isEmpty():
        # Aggregate only documents with duplicate rows. Wrapping the key in a struct lets Spark split skewed join keys.
        duplicates = join_document_results(docs, repeated, "left_semi").groupBy(
            struct(*DOCUMENT_KEY)
        )
        selected_doc = min_by("doc", xxhash64(col("doc").cast("string")))
        deduped = deduped.union(duplicates.agg(selected_doc.alias("doc")).select("doc"))
    return deduped.select("doc.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``DOCUMENT_KEY``, 64-bit ``fingerprint`` and a ``repeated`` flag for duplicate rows.

    A bit is set if it is set in the XXH64 of over half the text's shingles, counting duplicates. Only
    A to Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_shingles(all_words: Column) -> Column:
        def hash_shingle(first_word: Column, start: Column) -> Column:
            next_words = (
                get(all_words, start + offset) for offset in range(1, shingle_words)
            )
            return xxhash64(concat_ws(" ", first_word, *next_words))

        num_shingles = greatest(size(all_words) - shingle_words + 1, lit(1))
        return transform(F.slice(all_words, 1, num_shingles), hash_shingle)

    lowercased = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    keyed = docs.select(*key_columns(), "text")
    shingles = keyed.select(
        *DOCUMENT_KEY,
        posexplode_outer(let(words(lowercased), hash_shingles)).alias("start", "h"),
    )
    # Each sum packs the counters for two bits, 32 apart. A text's shingles are aggregated before the shuffle.
    packed_sums = [
        expr(f"sum(shiftright(h, {bit}) & {1 << 32 | 1})").alias(f"set{bit}")
        for bit in range(32)
    ]
    is_repeated = (count_if(coalesce("start", lit(0)) == 0) > 1).alias("repeated")
    aggregated = shingles.groupBy(*DOCUMENT_KEY).agg(
        F.count("h").alias("shingles"), is_repeated, *packed_sums
    )
    bit_counts = [
        f"shiftright(set{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}"
        for bit in range(64)
    ]
    bit_exprs = [
        f"if(2 * ({count}) > shingles, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    ]
    return aggregated.select(
        *DOCUMENT_KEY,
        _union_masks(expr(f"array({', '.join(bit_exprs)})")).alias("fingerprint"),
        "repeated",
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 1024
) -> DataFrame:
    """Return ``fingerprint`` edges that form the same connected components as all pairs within ``max_distance``."""
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    num_segments = 2 * max_distance + 1
    ring = [
        sum(1 << bit for bit in range(64) if bit * num_segments // 64 == segment)
        for segment in range(num_segments)
    ]
    ring = lit(np.array(ring, np.uint64).view(np.int64).tolist()).cast("array<long>")
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumns({"bucket": lit(0), "ring": ring})
    )
    with temporary_tables(fingerprints.sparkSession) as materialize:
        buckets = reduce(
            DataFrame.union,
            _bounded_buckets(members, num_segments, max_bucket, materialize),
        )
        return store(
            buckets.mapInArrow(
                partial(_link_buckets, max_distance=max_distance),
                "one long, other long",
            )
        )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    min_keys = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first")
    )
    components = store(
        with_component(
            min_keys,
            "fingerprint",
            find_hamming_edges(fingerprints, max_distance, max_bucket),
            "root",
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        fingerprints,
        lookup_join(components.drop("first"), representatives, ["root"]),
        ["fingerprint"],
    )


def _bounded_buckets(
    members: DataFrame, num_segments: int, max_bucket: int, materialize: Store
) -> Iterator[DataFrame]:
    """Yield the ``ring`` and ``members`` of the buckets small enough to search, one DataFrame per split level."""
    # A bucket with fewer varying bits than segments is necessarily small.
    is_oversized = (col("size") > max_bucket) & (bit_count("varying") >= num_segments)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        members = materialize(_assign_buckets(members, num_segments))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        bucket_stats = materialize(bucket_stats.filter(col("size") > 1))
        searchable = lookup_join(
            members, bucket_stats.filter(~is_oversized).select("bucket"), ["bucket"]
        )
        yield searchable.groupBy("bucket", "ring").agg(
            collect_list("fingerprint").alias("members")
        ).drop("bucket")
        if bucket_stats.filter(is_oversized).isEmpty():
            return
        new_rings = bucket_stats.filter(is_oversized).select(
            "bucket", _build_ring_masks(col("varying"), num_segments).alias("ring")
        )
        members = lookup_join(members.drop("ring"), new_rings, ["bucket"])


def _assign_buckets(members: DataFrame, num_segments: int) -> DataFrame:
    """Assign a bucket for each ring rotation, keyed on its first two segments, which must match exactly."""
    rotations = [
        F.slice(concat("ring", "ring"), start + 1, num_segments)
        for start in range(num_segments)
    ]
    rotated = members.select(
        "bucket", "fingerprint", explode(array(*rotations)).alias("ring")
    )
    prefix_bits = col("fingerprint").bitwiseAND(_union_masks(F.slice("ring", 1, 2)))
    return rotated.withColumn("bucket", xxhash64("bucket", "ring", prefix_bits))


def _build_ring_masks(bits: Column, num_segments: int) -> Column:
    """Distribute the set bits round-robin across a ring's segment masks."""
    all_bit_masks = expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    bit_masks = F.filter(all_bit_masks, lambda mask: mask.bitwiseAND(bits) != 0)
    segments = lit(list(range(num_segments)))
    return transform(
        segments,
        lambda segment: _union_masks(
            F.filter(bit_masks, lambda _, i: i % num_segments == segment)
        ),
    )


def _union_masks(masks: Column) -> Column:
    return aggregate(masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root member to its component root in the bucket, giving fewer edges than members."""
    for batch in batches:
        for row_slice in block_slices(list_view(batch["members"])[1], _BLOCK_MEMBERS):
            values, offsets = list_view(batch["members"][row_slice])
            rings = list_view(batch["ring"][row_slice])[0].reshape(len(offsets) - 1, -1)
            roots = _find_component_roots(
                len(values), *find_close_pairs(values, offsets, rings, max_distance)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"one": values[non_roots], "other": values[roots[non_roots]]}
            )


def find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, rings: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index pairs in each bucket that meet every chain threshold and are within ``max_distance``."""
    values = values.view(np.uint64)
    masks = rings.view(np.uint64).T
    num_segments = rings.shape[1]
    bucket_ids = np.repeat(np.arange(len(rings)), np.diff(offsets))
    active = np.arange(len(values))
    pairs = [np.empty((2, 0), np.int64)]
    for gap in range(1, np.diff(offsets).max()):
        left = active = active[active + gap < offsets[bucket_ids[active] + 1]]
        diff_bits = values[left] ^ values[left + gap]
        chain_distances = np.zeros(len(left), np.uint8)
        for chain_length in range(3, num_segments):
            chain_distances += np.bitwise_count(
                diff_bits & masks[chain_length - 1][bucket_ids[left]]
            )
            is_candidate = (
                chain_distances <= chain_length * max_distance // num_segments
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
            chain_distances = chain_distances[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.stack([left, left + gap]))
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
