"""Store a corpus as numbered blocks of hashed words, so shuffled data can be routed to each block."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import ArrayType, StructType

from firstrung.llm.blocks import lengths_to_offsets, text_blocks
from firstrung.llm.documents import sanitize_text
from firstrung.llm.parcels import ShuffleRouter, pack, unpack
from firstrung.llm.scratch import Store
from firstrung.operators.ordering import (
    PLACE,
    partition_offset,
    with_partition_positions,
)

# Arbitrary hashes for the start-of-text and end-of-text tokens.
START = 0x243F6A8885A308D3
END = 0x13198A2E03707344

# N-grams use a polynomial hash with this odd base and the word hashes as coefficients.
HASH_BITS, _BASE = 63, 0xD1342543DE82EF95

# Number of bands per MinHash sketch, and number of words per shingle.
SKETCH_BANDS, _SHINGLE_WORDS = 6, 4


@dataclass(frozen=True)
class WordBlocks:
    """A tokenized corpus: ``rows`` has one row per block, and ``route`` routes data by block address.

    Each row holds the block's ``address``, the hashes of its distinct ``words``, its ``tokens`` as
    indices into ``words``, and the passthrough columns of each document in ``docs``.
    """

    rows: DataFrame
    route: ShuffleRouter
    token_count: int


def build_word_blocks(
    docs: DataFrame, passthrough_cols: Sequence[Column | str], materialize: Store
) -> WordBlocks:
    """Split the ``text`` column into blocks and materialize them, so retried tasks see the same blocks."""
    texts = docs.select(
        struct(*passthrough_cols).alias("doc"), sanitize_text().alias("text")
    )
    schema = (
        StructType()
        .add("words", "binary")
        .add("tokens", "binary")
        .add("n_tokens", "long")
    )
    schema.add("docs", ArrayType(texts.schema["doc"].dataType.toNullable()))
    blocks = materialize(
        with_partition_positions(texts.mapInArrow(_pack_blocks, schema))
    )
    block_count, token_count = blocks.agg(count("*"), F.sum("n_tokens")).first()
    address = (
        (partition_offset(blocks, lit(1)) + col(PLACE)).cast("int").alias("address")
    )
    return WordBlocks(
        blocks.select(address, "words", "tokens", "docs"),
        ShuffleRouter(block_count),
        token_count or 0,
    )


@dataclass(frozen=True)
class Ngrams:
    """A block's n-grams of a single order: their ``hashes`` and, in ``ends``, one end position for each.

    ``places`` maps each token position to the index of the n-gram that ends there.
    """

    hashes: np.ndarray
    ends: np.ndarray
    places: np.ndarray


class WordBlock:
    """Executor-side view of one block, with each text delimited by ``START`` and ``END``."""

    def __init__(self, address: int, words: bytes, tokens: bytes):
        self.address = address
        self.words = unpack(words)[0].view(np.uint64)
        self.tokens = unpack(tokens)[0]
        self.starts = np.flatnonzero(
            self.tokens == np.searchsorted(self.words, np.uint64(START))
        )

    def ngrams(self, order: int) -> Ngrams:
        """Return the n-grams in ascending hash order. Each text is left-padded with ``START``.

        Positions are packed into the low bits of the hashes to speed up sorting. Hashes that differ only
        in those bits may appear more than once, with their tokens split across the entries.
        """
        positions = np.arange(len(self.tokens))
        if order == 0:
            return Ngrams(
                np.zeros(1, np.uint64), positions[:1], np.zeros_like(positions)
            )
        if order == 1:
            ends = np.empty(len(self.words), np.int64)
            ends[self.tokens] = positions
            return Ngrams(self.words, ends, self.tokens)
        hashes = self._hashes(order)
        position_mask = (1 << len(positions).bit_length()) - 1
        sort_indices = (
            np.sort(hashes.view(np.int64) & ~position_mask | positions) & position_mask
        )
        hashes = hashes[sort_indices]
        ngram_indices = np.empty_like(positions)
        is_run_start = np.append(True, hashes[1:] != hashes[:-1])
        ngram_indices[sort_indices], run_starts = np.cumsum(
            is_run_start
        ) - 1, np.flatnonzero(is_run_start)
        return Ngrams(hashes[run_starts], sort_indices[run_starts], ngram_indices)

    def sketches(self) -> np.ndarray:
        """Return one row of ``SKETCH_BANDS`` LSH bands per text, each band combining two MinHash values.

        Two texts match in a band with probability roughly the squared Jaccard similarity of their shingles.
        """
        hashes = self._hashes(_SHINGLE_WORDS)
        min_hashes = []
        for _ in range(2 * SKETCH_BANDS):
            hashes *= _BASE
            # Exclude the START shingle, which is identical for every text.
            hashes[self.starts] = 2**64 - 1
            min_hashes.append(np.minimum.reduceat(hashes, self.starts))
        return (
            np.column_stack(min_hashes[::2]) * _BASE + np.column_stack(min_hashes[1::2])
        ).view(np.int64)

    def _hashes(self, order: int) -> np.ndarray:
        hashes = token_hashes = self.words[self.tokens]
        for _ in range(order - 1):
            hashes = np.roll(hashes, 1)
            hashes[self.starts] = 0
            hashes *= _BASE
            hashes += token_hashes
        return hashes & ((1 << HASH_BITS) - 1)


def iter_word_blocks(batch: pa.Table | pa.RecordBatch) -> Iterator[WordBlock]:
    """Yield a ``WordBlock`` for each row with non-null ``tokens``. Runs on executors."""
    for address, words, tokens in zip(
        batch["address"], batch["words"], batch["tokens"]
    ):
        if tokens.is_valid:
            yield WordBlock(address.as_py(), words.as_py(), tokens.as_py())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_blocks(batch["text"]):
            (words, tokens), docs = _tokenize(batch["text"][rows]), batch["doc"][rows]
            block = {
                "words": [pack(words[None])],
                "tokens": [pack(tokens[None])],
                "n_tokens": [len(tokens)],
            }
            yield pa.record_batch(
                block | {"docs": pa.ListArray.from_arrays([0, len(docs)], docs)}
            )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    splits = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(splits.flatten()).to_numpy() > 0
    encoded = splits.flatten().cast(pa.binary()).filter(is_word).dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    ) >> (64 - HASH_BITS)
    words, word_ids = np.unique(
        np.append(hashes.view(np.int64), [START, END]), return_inverse=True
    )
    boundaries = lengths_to_offsets(is_word)[splits.offsets.to_numpy()].repeat(2)[1:-1]
    return words, np.insert(
        word_ids[encoded.indices.to_numpy()],
        boundaries,
        np.tile(word_ids[-2:], len(texts)),
    )
