"""Find pre-token boundaries in UTF-8 bytes. BPE merges never cross these boundaries.

The standard split patterns need only a few characters of context on either side, so they can be
vectorized over a block of bytes and evaluated independently for each chunk of a long text.
"""

import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maximum lookaround of any split rule in bytes, excluding special token matching.
_CONTEXT = 16

CHUNK_BYTES = 2 << 20


def character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, which has its own Unicode tables."""
    classes = np.full(0x110000, OTHER, np.uint8)
    patterns = {LETTER: r"[^\p{L}]+", NUMBER: r"[^\p{N}]+", SPACE: r"\S+"}
    for plane in np.arange(len(classes), dtype=np.uint32).reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, complement in patterns.items():
            classes[
                _code_points(
                    normalizers.Replace(Regex(complement), "").normalize_str(characters)
                )
            ] = char_class
    return classes


def byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character that it belongs to."""
    classes = class_table[:256][data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii = data[non_ascii_indices]
    classes[non_ascii_indices] = class_table[
        _code_points(non_ascii.tobytes().decode())
    ][(~continues(non_ascii)).cumsum() - 1]
    return classes


def continues(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def merge_contractions(
    data: np.ndarray, starts: np.ndarray, breaks: np.ndarray
) -> None:
    """Merge each leading apostrophe with its contraction suffix, in place, unless a break intervenes.

    ``starts`` and ``breaks`` are one element longer than ``data``; the last marks its end, which is a break.
    """
    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~breaks[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True


class ByteLevelSplitter:
    """A ``ByteLevel`` pre-tokenizer that also treats each special token as a single pre-token.

    A pre-token is a contraction, or a run of letters, digits or other symbols with an optional leading
    space. Remaining whitespace forms runs, excluding the last character when more text follows.
    """

    def __init__(self, config: dict):
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_match_options = any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_match_options
        ):
            raise ValueError(
                "Only tokenizers that split unchanged text at byte level are supported"
            )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = character_classes()
        self.context = _CONTEXT + max(map(len, self.special_ids), default=0)

    def chunks(
        self, data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of up to ``size`` bytes with their pre-token start masks. Texts start at ``offsets``."""
        for start in range(0, len(data), size):
            stop = min(start + size, len(data))
            low = max(start - self.context, 0)
            high = min(stop + self.context, len(data))
            while continues(data[low]):
                low -= 1
            while high < len(data) and continues(data[high]):
                high += 1
            starts = self._starts(
                data[low:high],
                offsets[slice(*np.searchsorted(offsets, [low, high]))] - low,
            )
            yield data[start:stop], starts[start - low : stop - low]

    def _starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        breaks = np.zeros(len(data) + 1, bool)
        breaks[text_starts], breaks[[0, -1]] = True, True
        spans = (match.span() for match in self._special.finditer(data.data))
        special_spans = [
            (start, end) for start, end in spans if not breaks[start + 1 : end].any()
        ]
        breaks[[boundary for span in special_spans for boundary in span]] = True
        classes = byte_classes(data, self._classes)
        starts = breaks.copy()
        class_changes = classes[1:] != classes[:-1]
        starts[1:-1] |= class_changes & (data[:-1] != ord(" "))
        last_whitespace = np.flatnonzero(
            class_changes & (classes[:-1] == SPACE) & ~breaks[1:-1]
        )
        while (is_continuation := continues(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        starts[last_whitespace] = True
        merge_contractions(data, starts, breaks)
        for start, end in special_spans:
            starts[start + 1 : end] = False
        return starts


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
