"""Encode texts with a BPE tokenizer that uses end-of-word suffixes, lowercases and drops whitespace.

No step of such a tokenizer crosses whitespace, so a text's token IDs are those of its words concatenated,
and each distinct word is encoded only once per block. The IDs match those of the tokenizers library.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from firstrung.llm.blocks import (
    strings_from_buffers,
    byte_view,
    list_view,
    lists_from_buffers,
)
from firstrung.llm.merges import BpeMerger
from firstrung.llm.pretokens import (
    NUMBER,
    SPACE,
    byte_classes,
    character_classes,
    continues,
    merge_contractions,
)

# The expected normalizers and pre-tokenizer pattern, as they appear in the tokenizer config.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Words per normalizer call. Limits memory use, as the library holds about 50 bytes per input byte.
_NORMALIZE_BATCH_SIZE = 4096


class WordEncoder:
    """Executor-side BPE encoder built from a tokenizer config with end-of-word suffixes."""

    def __init__(self, config: dict):
        steps = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", ())
        ]
        if steps != _NORMALIZERS or json.dumps(_SPLIT_PATTERN) not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError(
                "Only tokenizers that split lower-cased text into words and digits are supported"
            )
        self._merges = BpeMerger(config["model"])
        self._classes = character_classes()
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = Tokenizer.from_str(
            json.dumps(config | empty_model)
        ).normalizer
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._special_texts = pa.array(
            [token["content"] for token in added_tokens], pa.large_string()
        )
        self._special_ids = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )
        non_ascii_spaces = [
            chr(codepoint)
            for codepoint in np.flatnonzero(self._classes == SPACE)
            if codepoint >= 0x80
        ]
        # After these replacements, words and special tokens are delimited by ASCII whitespace only.
        self._separations = {f"[{''.join(non_ascii_spaces)}]": " "}
        if added_tokens:
            self._separations[
                "|".join(re.escape(token["content"]) for token in added_tokens)
            ] = r" \0 "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token IDs for each text."""
        texts = texts.cast(pa.large_string())
        for pattern, replacement in self._separations.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        words = pc.ascii_split_whitespace(texts)
        word_dict = words.flatten().dictionary_encode()
        encodings = pa.concat_arrays(
            [
                self._special_ids,
                self._encode_words(self._normalized(word_dict.dictionary)),
            ]
        )
        bpe_indices = pa.array(
            np.arange(len(self._special_ids), len(encodings), dtype=np.int32)
        )
        encoding_indices = pc.coalesce(
            pc.index_in(word_dict.dictionary, self._special_texts), bpe_indices
        )
        ids, offsets = list_view(
            encodings.take(encoding_indices.take(word_dict.indices))
        )
        return lists_from_buffers(ids, offsets[words.offsets.to_numpy()])

    def _normalized(self, words: pa.Array) -> pa.Array:
        """Lowercase ASCII words, and normalize the rest with the library so its Unicode tables apply."""
        is_non_ascii = pc.invert(pc.string_is_ascii(words))
        non_ascii = words.filter(is_non_ascii).to_pylist()
        normalized = []
        for start in range(0, len(non_ascii), _NORMALIZE_BATCH_SIZE):
            normalized += self._normalizer.normalize_str(
                " ".join(non_ascii[start : start + _NORMALIZE_BATCH_SIZE])
            ).split(" ")
        return pc.replace_with_mask(
            pc.ascii_lower(words), is_non_ascii, pa.array(normalized, words.type)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize into letter runs, symbol runs, single digits and contractions, then apply BPE merges."""
        data, offsets = byte_view(words)
        classes = byte_classes(data, self._classes)
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[offsets] = True
        is_pretoken_start = is_word_boundary.copy()
        is_pretoken_start[1:-1] |= (classes[1:] != classes[:-1]) | (
            (classes[1:] == NUMBER) & ~continues(data[1:])
        )
        merge_contractions(data, is_pretoken_start, is_word_boundary)
        pretoken_offsets = np.flatnonzero(is_pretoken_start)
        ids, id_offsets = list_view(
            self._merges.encode(strings_from_buffers(data, pretoken_offsets))
        )
        return lists_from_buffers(
            ids, id_offsets[np.searchsorted(pretoken_offsets, offsets)]
        )
