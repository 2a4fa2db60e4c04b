"""An interpolated, modified Kneser-Ney n-gram model with counts distributed across the cluster.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Let c be the count of an n-gram or, below the highest order, its continuation count
(the number of distinct preceding words). With a discount D per order for c = 1, 2 and 3 or more:

    P(w | h) = (c(hw) - D) / c(h*) + (sum of the discounts after h) / c(h*) * P(w | shorter h)

Every word and n-gram in the training text is counted, without pruning. Counts are sharded by the
hash of the whole n-gram. For scoring, each block of documents requests the counts of its distinct
n-grams from the shards and interpolates them. A frequent n-gram is therefore shuffled once per
block rather than once per occurrence.

Within a shard, n-grams are identified by fingerprint, so no vocabulary is stored. Shards grow in
number rather than in size, which keeps the collision probability per n-gram below 4e-6 regardless
of model size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from firstrung.llm.blocks import lengths_to_offsets, run_offsets
from firstrung.llm.documents import checksum
from firstrung.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    apply_by_address,
    pack,
    compute_shard_count,
    unpack,
    unpack_all,
)
from firstrung.llm.scratch import Store, temporary_tables, store
from firstrung.llm.word_blocks import (
    HASH_BITS,
    Ngrams,
    WordBlock,
    WordBlocks,
    iter_word_blocks,
    build_word_blocks,
)

# Used when an order has too few rare n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Tokens per shard during training, and per shard replica during scoring.
_SHARD_TOKENS = 1 << 20

_FINGERPRINT_BITS = 38

# Minimum amount of text that justifies a separate scoring pass.
_WAVE_BYTES = 32 << 20

_SUMMED = f"{PAYLOAD_SCHEMA}, counts binary, tally array<long>"


@dataclass(frozen=True)
class NgramKeyEncoder:
    """Encodes an n-gram as an integer key of order, shard and fingerprint, from most to least significant."""

    order: int
    shards: int

    def of(self, ngrams: Ngrams, order: int) -> np.ndarray:
        """Return the keys of the given n-grams, preserving the sort order of their hashes."""
        divisor = -(-(1 << (HASH_BITS - _FINGERPRINT_BITS)) // self.shards)
        return (ngrams.hashes // divisor).view(np.int64) + (
            order * self.shards << _FINGERPRINT_BITS
        )

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return (keys >> _FINGERPRINT_BITS).astype(np.uint32) % self.shards


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model.

    ``counts`` has one payload per shard and order. Each record holds a key, that n-gram's count and,
    below the highest order, the total count of the n-grams that extend it and how many of them have
    a count of 1, 2 and 3 or more.

    For each order from 1, ``sizes`` holds the number of distinct n-grams and ``discounts`` the three
    discounts. ``learnt`` holds the ``checksum`` of every training text. ``novelty`` is the Good-Turing
    estimate of the fraction of highest-order n-grams in new text that the model has not seen.
    """

    keys: NgramKeyEncoder
    counts: DataFrame
    sizes: list[int]
    discounts: list[tuple[float, float, float]]
    learnt: DataFrame
    novelty: float


def train(texts: DataFrame, order: int = 3, keep: Store = store) -> KneserNeyModel:
    """Count all n-grams in a single scan of the ``text`` column and persist the counts with ``keep``.

    Orders are counted from highest to lowest. A shard cannot recover an n-gram's words from its key,
    so it returns each total to one of the blocks that sent it. That block updates the counts of the
    n-gram's suffix and context, so each distinct n-gram contributes once to the next lower order.
    """
    if order < 1:
        raise ValueError("The order must be positive")
    with temporary_tables(texts.sparkSession) as store_temp:
        blocks = build_word_blocks(texts, [checksum()], store_temp)
        num_shards = compute_shard_count(
            texts.sparkSession, blocks.token_count, _SHARD_TOKENS
        )
        if num_shards * (order + 1) >> (HASH_BITS - _FINGERPRINT_BITS):
            raise ValueError(
                "There is too much training text for a key to name its shard"
            )
        keys = NgramKeyEncoder(order, num_shards)
        shard_router = ShuffleRouter(num_shards)
        tables = []
        blocks_df = blocks.rows.drop("docs")
        aggregate_counts = partial(_aggregate_shard_counts, back=blocks.route)
        partial_counts_df = blocks_df.mapInArrow(
            partial(_emit_highest_order_counts, keys=keys, route=shard_router),
            PAYLOAD_SCHEMA,
        )
        for ngram_order in reversed(range(order + 1)):
            if tables:
                totals_df = blocks.route.deliver(
                    tables[0].select("address", "parcel").dropna()
                )
                emit_counts = partial(
                    _emit_lower_order_counts,
                    order=ngram_order,
                    keys=keys,
                    route=shard_router,
                )
                partial_counts_df = apply_by_address(
                    blocks_df.unionByName(totals_df, allowMissingColumns=True),
                    emit_counts,
                    PAYLOAD_SCHEMA,
                )
            tables.insert(
                0,
                keep(
                    apply_by_address(
                        shard_router.deliver(partial_counts_df),
                        aggregate_counts,
                        _SUMMED,
                    )
                ),
            )
        checksums_df = keep(blocks.rows.select(inline("docs")).distinct())
    order_stats = [
        table.agg(*(F.sum(col("tally")[index]) for index in range(5))).first()
        for table in tables[1:]
    ]
    sizes = [stats[0] or 0 for stats in order_stats]
    discounts = [estimate_discounts(stats[1:]) for stats in order_stats]
    counts_df = reduce(DataFrame.union, tables).select("address", "counts").dropna()
    unseen_rate = (order_stats[-1][1] or 0) / max(blocks.token_count, 1)
    return KneserNeyModel(keys, counts_df, sizes, discounts, checksums_df, unseen_rate)


def estimate_discounts(
    count_of_counts: Sequence[int | None],
) -> tuple[float, float, float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    passthrough_cols: Sequence[Column | str],
    oov_vocab_size: int = 10**7,
    waves: int = 8,
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens`` (words plus the end token) and ``perplexity`` for each row.

    The result also includes ``n_unseen``, the number of tokens whose highest-order n-gram is not in
    the model, and the text's ``sketch``, in which near-duplicates are likely to share a band.

    The probability mass discounted at the lowest order is spread uniformly over the model's words and
    ``oov_vocab_size`` out-of-vocabulary words. The corpus is scored in at most ``waves`` sequential
    passes. Each pass rescans ``docs``, trading time for scratch space without affecting the result.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    waves = min(waves, text_bytes // _WAVE_BYTES + 1)
    scored_dfs = []
    score_block = partial(
        _score_block,
        discounts=model.discounts,
        outcomes=model.sizes[0] + oov_vocab_size,
    )
    for pass_index in range(waves):
        with temporary_tables(docs.sparkSession) as store_temp:
            blocks = build_word_blocks(
                docs.where(pmod(xxhash64("text"), waves) == pass_index),
                passthrough_cols,
                store_temp,
            )
            doc_type = blocks.rows.schema["docs"].dataType.elementType
            output_schema = (
                StructType()
                .add("doc", doc_type)
                .add("n_tokens", "long")
                .add("perplexity", "double")
            )
            output_schema.add("n_unseen", "long").add("sketch", ArrayType(LongType()))
            combined_df = blocks.rows.unionByName(
                _lookup_ngram_counts(blocks, model), allowMissingColumns=True
            )
            scored_dfs.append(
                store(apply_by_address(combined_df, score_block, output_schema))
            )
    return reduce(DataFrame.union, scored_dfs).select(
        "doc.*", "n_tokens", "perplexity", "n_unseen", "sketch"
    )


def _emit_highest_order_counts(
    batches: Iterator[pa.RecordBatch], keys: NgramKeyEncoder, route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_word_blocks(batch):
            ngrams = block.ngrams(keys.order)
            counts = np.bincount(
                np.delete(ngrams.places, block.starts), minlength=len(ngrams.ends)
            )
            yield from route.send(
                _build_count_records(block, keys.of(ngrams, keys.order), [counts], keys)
            ).to_batches()


def _emit_lower_order_counts(
    rows: pa.Table, order: int, keys: NgramKeyEncoder, route: ShuffleRouter
) -> pa.Table:
    """Emit suffix continuation counts and context statistics for the n-grams returned to a block."""
    totals = rows["parcel"].drop_null()
    if not len(totals):
        return route.send(np.empty((1, 0), np.int64))
    (_, ngram_indices, counts), block = unpack_all(totals), next(iter_word_blocks(rows))
    ngrams = block.ngrams(order)
    ends = block.ngrams(order + 1).ends[ngram_indices]
    suffixes = ngrams.places[ends]
    contexts = ngrams.places[ends - 1]
    num_ngrams = len(ngrams.ends)
    context_stats = [
        np.bincount(contexts, weights, num_ngrams)
        for weights in (counts, counts == 1, counts == 2, counts > 2)
    ]
    return route.send(
        _build_count_records(
            block,
            keys.of(ngrams, order),
            [np.bincount(suffixes, None, num_ngrams), *context_stats],
            keys,
        )
    )


def _build_count_records(
    block: WordBlock,
    ngram_keys: np.ndarray,
    counts: list[np.ndarray],
    keys: NgramKeyEncoder,
) -> np.ndarray:
    """Build (shard address, block address, index in block, key, counts) records for n-grams with nonzero counts."""
    indices = np.flatnonzero(sum(counts[:2]) > 0)
    ngram_keys = ngram_keys[indices]
    block_addresses = np.full(len(indices), block.address)
    return np.array(
        [
            keys.homes(ngram_keys),
            block_addresses,
            indices,
            ngram_keys,
            *(field[indices] for field in counts),
        ],
        np.int64,
    )


def _aggregate_shard_counts(rows: pa.Table, back: ShuffleRouter) -> pa.Table:
    """Return payloads of totals for the source blocks, plus a row with the shard's ``counts`` sorted by key.

    That row's ``tally`` holds the number of distinct n-grams and how many have counts 1, 2, 3 and 4.
    """
    _, block_addresses, ngram_indices, ngram_keys, *partial_counts = unpack_all(
        rows["parcel"]
    )
    key_order = np.argsort(ngram_keys)
    group_starts = run_offsets(ngram_keys[key_order])[:-1]
    counts = np.stack(
        [
            ngram_keys[key_order[group_starts]],
            *(
                np.add.reduceat(field[key_order], group_starts)
                for field in partial_counts
            ),
        ]
    )
    representatives = key_order[group_starts][counts[1] > 0]
    totals = counts[1][counts[1] > 0]
    stats = [
        len(totals),
        *(np.count_nonzero(totals == count) for count in (1, 2, 3, 4)),
    ]
    shard_row = pa.table(
        {"address": rows["address"][:1], "counts": [pack(counts)], "tally": [stats]}
    )
    responses = back.send(
        np.stack(
            [block_addresses[representatives], ngram_indices[representatives], totals]
        )
    )
    return pa.concat_tables([responses, shard_row], promote_options="default")


def _lookup_ngram_counts(blocks: WordBlocks, model: KneserNeyModel) -> DataFrame:
    """Join the blocks' n-grams to their counts, replicating shards when the request volume is high."""
    num_shards = model.keys.shards
    shard_router = ShuffleRouter(
        num_shards * (blocks.token_count // (num_shards * _SHARD_TOKENS) + 1)
    )
    requests_df = blocks.rows.drop("docs").mapInArrow(
        partial(_emit_count_requests, keys=model.keys, route=shard_router),
        PAYLOAD_SCHEMA,
    )
    replica_addresses = sequence(
        "address", lit(shard_router.addresses - 1), lit(num_shards)
    )
    counts_df = model.counts.select(
        explode(replica_addresses).alias("address"), "counts"
    )
    combined_df = shard_router.deliver(requests_df).unionByName(
        counts_df, allowMissingColumns=True
    )
    return blocks.route.deliver(
        apply_by_address(
            combined_df,
            partial(_emit_count_responses, route=blocks.route),
            PAYLOAD_SCHEMA,
        )
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], keys: NgramKeyEncoder, route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Emit a (shard address, block address, request id, key) record for each distinct n-gram in each block."""
    for batch in batches:
        for block in iter_word_blocks(batch):
            lookup_keys = np.concatenate(
                [keys.of(block.ngrams(order), order) for order in range(keys.order + 1)]
            )
            addresses = (
                keys.homes(lookup_keys) + block.address * keys.shards % route.addresses
            )
            records = np.stack(
                np.broadcast_arrays(
                    addresses, block.address, np.arange(len(lookup_keys)), lookup_keys
                )
            )
            yield from route.send(records).to_batches()


def _emit_count_responses(rows: pa.Table, route: ShuffleRouter) -> pa.Table:
    """Emit a (block address, request id, counts) record for each key found in the shard, one order at a time."""
    responses = [route.send(np.empty((1, 0), np.int64))]
    if requests := [
        unpack(payload.as_py())[1:] for payload in rows["parcel"].drop_null()
    ]:
        block_addresses, request_ids, lookup_keys = np.hstack(
            sorted(requests, key=lambda records: records[0, 0])
        )
        for payload in rows["counts"].drop_null():
            ngram_keys, *counts = unpack(payload.as_py())
            in_range = np.flatnonzero(
                (lookup_keys >= ngram_keys[0]) & (lookup_keys <= ngram_keys[-1])
            )
            positions = np.searchsorted(ngram_keys, lookup_keys[in_range])
            hits = np.flatnonzero(ngram_keys[positions] == lookup_keys[in_range])
            matched, positions = in_range[hits], positions[hits]
            responses.append(
                route.send(
                    np.stack(
                        [
                            block_addresses[matched],
                            request_ids[matched],
                            *(field[positions] for field in counts),
                        ]
                    )
                )
            )
    return pa.concat_tables(responses)


def _score_block(rows: pa.Table, discounts: list[tuple], outcomes: int) -> pa.Table:
    """Score a block's documents, interpolating once per distinct n-gram from the lowest order up."""
    block = next(iter_word_blocks(rows))
    ngrams_by_order = [block.ngrams(order) for order in range(len(discounts) + 1)]
    order_offsets = lengths_to_offsets([len(ngrams.ends) for ngrams in ngrams_by_order])
    ngram_stats = np.zeros((5, order_offsets[-1]), np.int64)
    for payload in rows["parcel"].drop_null():
        _, request_ids, *counts = unpack(payload.as_py())
        for field, values in zip(ngram_stats, counts):
            field[request_ids] = values
    ngram_stats = np.split(ngram_stats, order_offsets[1:-1], axis=1)
    probabilities = np.array([1 / outcomes])
    for order, order_discounts in enumerate(discounts, 1):
        ends = ngrams_by_order[order].ends
        lower_order_indices = ngrams_by_order[order - 1].places
        counts, (_, totals, *extension_counts), contexts = (
            ngram_stats[order][0],
            ngram_stats[order - 1],
            lower_order_indices[ends - 1],
        )
        discounted_counts = (
            counts - np.array([0, *order_discounts])[np.minimum(counts, 3)]
        )
        backoff_mass = sum(
            discount * count
            for discount, count in zip(order_discounts, extension_counts)
        )[contexts]
        probabilities = probabilities[lower_order_indices[ends]]
        totals = totals[contexts]
        # An unseen context backs off entirely to the lower order.
        probabilities = (
            discounted_counts + (backoff_mass + (totals == 0)) * probabilities
        ) / np.maximum(totals, 1)
    neg_log_probs = -np.log(probabilities)[ngrams_by_order[-1].places]
    neg_log_probs[block.starts] = 0
    lengths = np.diff(block.starts, append=len(neg_log_probs)) - 1
    perplexity = np.exp(np.add.reduceat(neg_log_probs, block.starts) / lengths)
    is_unseen = (ngram_stats[-1][0] == 0)[ngrams_by_order[-1].places]
    sketches = block.sketches()
    is_unseen[block.starts] = False
    sketch = pa.ListArray.from_arrays(
        np.arange(len(sketches) + 1) * sketches.shape[1], sketches.ravel()
    )
    scores = {
        "doc": pc.list_flatten(rows["docs"]),
        "n_tokens": lengths,
        "perplexity": perplexity,
    }
    return pa.table(
        scores
        | {
            "n_unseen": np.add.reduceat(is_unseen, block.starts, dtype=np.int64),
            "sketch": sketch,
        }
    )
