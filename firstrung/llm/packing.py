"""Pack documents into training sequences using best-fit decreasing, without splitting documents that fit.

The method follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): chunks are
processed longest first, and a segment tree over the remaining capacities finds the best-fitting
open sequence for each.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The
packing plan is therefore computed as runs from the chunk counts per length, so its size depends on
the sequence length rather than the corpus size. Spark then ranks the chunks and joins them to the
plan. The result is identical to packing the whole corpus sequentially, with no loss from partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from firstrung.llm.blocks import (
    strings_from_buffers,
    list_view,
    lengths_to_offsets,
    text_blocks,
)
from firstrung.llm.bpe import ByteVocabulary, encode_texts
from firstrung.llm.documents import sanitize_text
from firstrung.llm.merges import read_tokenizer
from firstrung.llm.scratch import store
from firstrung.llm.word_bpe import WordEncoder
from firstrung.operators.ordering import with_row_number

# Plans with more runs than this use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_RUNS = 500_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    eos_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks of ``length`` tokens (the last may be shorter).

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` in the document,
    its ``length``, and its ``ids`` as the bytes of a NumPy array of ``id_type``. Null or empty text
    produces one chunk containing only ``eos_id``. Every row is chunked, including duplicates and rows
    with null ids. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    all_ids = [
        eos_id,
        *tokenizer["model"]["vocab"].values(),
        *(token["id"] for token in tokenizer["added_tokens"]),
    ]
    if max(all_ids) > np.iinfo(id_type).max:
        raise ValueError(f"The tokenizer's ids do not fit {id_type}")
    word_suffix = tokenizer["model"].get("end_of_word_suffix")
    encoder = WordEncoder(tokenizer) if word_suffix else ByteVocabulary(tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch["text"]):
                texts = batch["text"][rows]
                ids, offsets = list_view(
                    encoder.encode(texts)
                    if word_suffix
                    else encode_texts(texts, encoder)
                )
                ids = np.insert(ids, offsets[1:], eos_id).astype(id_type)
                doc_lengths = np.diff(offsets) + 1
                chunk_counts = -(-doc_lengths // length)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                chunk_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(chunk_counts)[doc_indices]
                )
                chunk_lengths = np.minimum(
                    doc_lengths[doc_indices] - chunk_indices * length, length
                )
                chunk_bytes = strings_from_buffers(
                    ids.view(np.uint8), lengths_to_offsets(chunk_lengths) * ids.itemsize
                ).cast(pa.binary())
                columns = [
                    batch["doc_id"][rows].take(doc_indices),
                    chunk_indices.astype(np.int32),
                    chunk_indices * length,
                    chunk_lengths,
                ]
                yield pa.record_batch(
                    [*columns, chunk_bytes],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks_df: DataFrame, length: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires the columns ``doc_id``, ``piece`` and ``length`` (between 1 and the sequence length).
    Chunks of equal length are assigned in ``doc_id``, ``piece`` order. All input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    input_struct = struct("*").alias("kept")
    indexed_df = store(
        chunks_df.drop("sequence_id", "offset").select(
            input_struct, monotonically_increasing_id().alias("row")
        )
    )
    metadata_df = indexed_df.select("row", "kept.doc_id", "kept.piece", "kept.length")
    runs = plan_runs(dict(metadata_df.groupBy("length").count().collect()), length)
    plan_df = chunks_df.sparkSession.createDataFrame(
        pa.table(
            list(np.array(runs, np.int64).reshape(-1, len(PackingRun._fields)).T),
            PackingRun._fields,
        )
    )
    ranked_df = with_row_number(
        metadata_df, [desc("length"), "doc_id", "piece", "row"], "rank"
    )
    joined_df = ranked_df.join(
        broadcast(plan_df) if len(runs) <= _MAX_BROADCAST_RUNS else plan_df, "length"
    )
    assignments_df = joined_df.filter(
        "rank - first_rank BETWEEN 0 AND sequences * each - 1"
    ).selectExpr(
        "row",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "used + (rank - first_rank) % each * length AS offset",
    )
    return indexed_df.join(assignments_df.hint("shuffle_hash"), "row").select(
        "kept.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and the source of each chunk.

    ``doc_ids``, ``starts`` and ``lengths`` list the chunks in order, as needed to build attention masks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = packed_df.repartition("sequence_id").groupBy("sequence_id")
    return grouped.agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.start").alias("starts"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


class PackingRun(NamedTuple):
    """A run of equal-length chunks with consecutive ranks, assigned to consecutive sequences.

    Every sequence in the run already holds ``used`` tokens and receives ``each`` chunks.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    used: int


class OpenSequences:
    """Ranges of open sequences, indexed by remaining capacity with a max segment tree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def add(self, capacity: int, sequences: range) -> None:
        if capacity and sequences:
            self._with_room[capacity].append(sequences)
            self._refresh(capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, range] | None:
        """Remove and return a range of sequences with the smallest sufficient capacity, in logarithmic time."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequences = self._with_room[capacity].pop()
        self._refresh(capacity)
        return capacity, sequences

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_runs(counts_by_length: Mapping[int, int], length: int) -> list[PackingRun]:
    """Build a best-fit decreasing plan from chunk counts per length. Chunks are ranked from 1, longest first.

    Adding a chunk only reduces a sequence's remaining capacity, so it stays the best fit for as long
    as chunks of that length fit.
    """
    if not all(size and 0 < size <= length for size in counts_by_length):
        raise ValueError(f"Every piece must have 1 to {length} tokens")
    open_sequences = OpenSequences(length)
    runs = []
    rank = 1
    next_id = 0
    for size, remaining in sorted(counts_by_length.items(), reverse=True):
        while remaining:
            capacity, sequences = open_sequences.take_tightest(size) or (
                length,
                range(next_id, next_id + remaining),
            )
            per_sequence = min(capacity // size, remaining)
            assigned = sequences[: remaining // per_sequence]
            runs.append(
                PackingRun(
                    size,
                    rank,
                    assigned.start,
                    len(assigned),
                    per_sequence,
                    length - capacity,
                )
            )
            open_sequences.add(capacity - per_sequence * size, assigned)
            if capacity < length:
                open_sequences.add(capacity, sequences[len(assigned) :])
            next_id = max(next_id, assigned.stop)
            rank = rank + per_sequence * len(assigned)
            remaining = remaining - per_sequence * len(assigned)
    return runs
