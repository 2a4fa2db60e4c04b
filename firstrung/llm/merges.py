"""Apply the merge rules of a byte-level BPE vocabulary to batches of pre-tokens."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from firstrung.llm.blocks import byte_view, lists_from_buffers, lengths_to_offsets

# Vocabulary files map printable bytes to themselves and all other bytes to code points from 256 upward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}

_NO_MERGE = np.iinfo(np.uint32).max

# Maximum pre-token length for vectorized merging, and the chunk size for longer pre-tokens, both in bytes.
_SHORT, _STRIDE = 48, 1 << 16


def read_tokenizer(path: str) -> dict:
    """Load a ``tokenizer.json`` file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return json.loads(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    )


class BpeMerger:
    """Applies a tokenizer's BPE ``model`` by repeatedly merging the leftmost pair with the lowest rank."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(name) for name in unsupported_options
        ):
            raise ValueError("Only plain byte-level BPE models are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        characters = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_bytes = np.array(
            [vocab[character] for character in characters], np.int32
        )
        self._last_bytes = np.array(
            [vocab[character + word_suffix] for character in characters], np.int32
        )
        self._pairs = pd.Index(
            [left << 32 | right for left, right, _ in rules], dtype=np.int64
        )
        self._results = np.array([result for _, _, result in rules], np.int32)
        token_lengths = [1] * (max(vocab.values()) + 1)
        for left, right, result in rules:
            token_lengths[result] = token_lengths[left] + token_lengths[right]
        self._sizes = np.array(token_lengths, np.int32)
        self.lookahead = compute_safe_lookahead(rules, token_lengths)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return a list of token ids for each pre-token. Pre-tokens must be non-empty byte strings."""
        data, offsets = byte_view(pretokens)
        tokens = self._inner_bytes[data]
        lengths = np.diff(offsets)
        tokens[offsets[1:] - 1] = self._last_bytes[data[offsets[1:] - 1]]
        merged, counts = self._merge_short(tokens, offsets)
        for index in np.flatnonzero(lengths > _SHORT):
            ids = self._merge_long(tokens[offsets[index] : offsets[index + 1]])
            merged[offsets[index] : offsets[index] + len(ids)], counts[index] = (
                ids,
                len(ids),
            )
        return lists_from_buffers(merged[merged >= 0], lengths_to_offsets(counts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_short(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each short pre-token's merged ids, stored at its offset and padded with -1, and its token count.

        Pre-tokens of equal length form the columns of a matrix. Each merge shortens a column by one
        token, so it joins the batch for the next shorter length until no merge applies.
        """
        lengths = np.diff(offsets)
        merged = np.full(len(tokens), -1, np.int32)
        counts = np.zeros(len(lengths), np.int64)
        initial_ranks = self._ranks(tokens, np.roll(tokens, -1))
        initial_ranks[offsets[1:] - 1] = _NO_MERGE
        max_length = lengths[lengths <= _SHORT].max(initial=0)
        word_indices = np.empty(0, np.int64)
        ids = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length, 0), np.uint32)
        for length in range(max_length, 0, -1):
            row_offsets = np.arange(length)[:, None]
            new_indices = np.flatnonzero(lengths == length)
            positions = offsets[new_indices] + row_offsets
            word_indices = np.concatenate([word_indices, new_indices])
            ids = np.hstack([ids, tokens[positions]])
            ranks = np.hstack([ranks, initial_ranks[positions]])
            min_ranks = ranks.min(axis=0)
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            (
                merged[offsets[word_indices[done]] + row_offsets],
                counts[word_indices[done]],
            ) = (ids.take(done, axis=1), length)
            word_indices = word_indices[active]
            ids, ranks = self._merge_once(
                ids.take(active, axis=1), ranks.take(active, axis=1), min_ranks[active]
            )
        return merged, counts

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each column. ``ranks`` holds the merge rank of each token with the next."""
        pos = (ranks == min_ranks).argmax(axis=0)
        columns = np.arange(len(min_ranks))
        last = len(ids) - 2
        prefix_mask = np.arange(last + 1)[:, None] < pos
        ids = np.where(prefix_mask, ids[:-1], ids[1:])
        ranks = np.where(prefix_mask, ranks[:-1], ranks[1:])
        ids[pos, columns] = merged_ids = self._results[min_ranks]
        ranks[pos, columns] = self._ranks(
            merged_ids, ids[np.minimum(pos + 1, last), columns]
        )
        ranks[pos - 1, columns] = self._ranks(ids[pos - 1, columns], merged_ids)
        ranks[last:] = _NO_MERGE
        return ids, ranks

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge a long pre-token in chunks, keeping from each only the tokens that later input cannot change."""
        chunks = []
        while len(tokens) > _STRIDE + self.lookahead:
            ids = self._merge_by_heap(tokens[: _STRIDE + self.lookahead])
            chunks.append(ids[self._sizes[ids].cumsum() <= _STRIDE])
            tokens = tokens[self._sizes[chunks[-1]].sum() :]
        return np.concatenate([*chunks, self._merge_by_heap(tokens)])

    def _merge_by_heap(self, tokens: np.ndarray) -> np.ndarray:
        ids = [*tokens.tolist(), -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = self._ranks(tokens[:-1], tokens[1:]).tolist()
        heap = sorted(
            (rank, pos, ids[pos], ids[pos + 1])
            for pos, rank in enumerate(ranks)
            if rank != _NO_MERGE
        )
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._results[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := ids[left_pos] << 32 | ids[right_pos]) in self._pairs:
                    heapq.heappush(
                        heap,
                        (
                            self._pairs.get_loc(pair),
                            left_pos,
                            ids[left_pos],
                            ids[right_pos],
                        ),
                    )
        return np.array([token for token in ids if token >= 0], np.int32)


def compute_safe_lookahead(
    rules: list[tuple[int, int, int]], token_lengths: list[int]
) -> int:
    """Return a lookahead in bytes: appending text cannot change a token that ends at least this far from the end.

    The (left, right, result) rules apply in order. When text is appended, a rule may consume the last
    token and prevent a later rule from using it. That frees the later rule's left token, and the
    effect cascades leftward. ``max_distance`` tracks these chains: for each token, how far from the
    end it can start and still be affected. See Berglund and van der Merwe, "Formalizing BPE
    Tokenization" (2023), who show that the chains are finite.
    """
    max_distance = [0] * len(token_lengths)
    used_tokens = set()
    for left, right, result in rules:
        if result in used_tokens:
            raise ValueError(
                "A merge uses a token that a later merge makes, so no lookahead is known"
            )
        used_tokens.update((left, right))
        max_distance[left] = max(
            max_distance[left], token_lengths[left] + max_distance[right]
        )
        max_distance[result] = max(max_distance[result], max_distance[left])
    return max(max_distance)
