"""Byte-level BPE encoding and decoding as streaming transducers.

The encoder takes text in chunks that may end anywhere. It emits each token as soon as the merge
list's lookahead shows that no further text can change it, and carries only the few bytes after
that. The decoder carries only an unfinished character. Neither's state grows with the text, not
even within one endless word. Both agree with the tokenizers library.
"""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from firstrung.llm.blocks import (
    strings_from_buffers,
    byte_view,
    lists_from_buffers,
    lengths_to_offsets,
    text_blocks,
)
from firstrung.llm.documents import sanitize_text
from firstrung.llm.merges import CHAR_TO_BYTE, BpeMerger, read_tokenizer
from firstrung.llm.pretokens import CHUNK_BYTES, ByteLevelSplitter

_DECODE_BATCH_SIZE = 1 << 16


def encode_text(text: Column | str, tokenizer_file: str) -> Column:
    """The ids of a whole text, as an array. Null and empty texts have none.

    Nothing is added, and a special token's text within the text becomes that token. As a column
    expression it treats every row on its own and leaves all other columns alone.
    """
    vocabulary = ByteVocabulary(read_tokenizer(tokenizer_file))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_texts(texts[rows], vocabulary) for rows in text_blocks(texts)]
        )

    # Marked so, it is not computed anew for each expression that uses the ids.
    return encode.asNondeterministic()(sanitize_text(text))


def decode_token_ids(ids: Column | str, tokenizer_file: str) -> Column:
    """The text of an array of ids, special tokens included. A null or empty array gives empty text.

    Null and unknown ids are skipped, and bytes that form no character become U+FFFD.
    """
    vocabulary = ByteVocabulary(read_tokenizer(tokenizer_file))
    spellings = vocabulary.spellings

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        decoder, texts = StreamDecoder(spellings), []
        for listed in id_lists:
            steps = range(0, len(listed), _DECODE_BATCH_SIZE)
            pieces = [
                decoder.feed(listed.values.slice(start, _DECODE_BATCH_SIZE))
                for start in steps
            ]
            texts.append("".join([*pieces, decoder.finish()]))
        return pa.array(texts, pa.string())

    return decode(coalesce(ids, array()))


class ByteVocabulary:
    """A byte-level tokenizer file, prepared for use in tasks."""

    def __init__(self, tokenizer: dict):
        self.splitter = ByteLevelSplitter(tokenizer)
        self.merges = BpeMerger(tokenizer["model"])
        special_ids = self.splitter.special_ids
        spelt = {
            number: bytes(map(CHAR_TO_BYTE.get, token))
            for token, number in tokenizer["model"]["vocab"].items()
        }
        spelt |= {number: text for text, number in special_ids.items()}
        self.spellings = pa.array(
            [spelt.get(number, b"") for number in range(max(spelt) + 1)],
            pa.large_binary(),
        )
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self.lookahead = max(self.merges.lookahead, self.splitter.context)
        self._special_texts = pa.array(special_ids.keys(), pa.large_binary())
        self._special_ids = pa.array(
            [[number] for number in special_ids.values()], pa.list_(pa.int32())
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """The list of ids for each pre-token. Equal ones are merged only once."""
        distinct = pretokens.dictionary_encode()
        encodings = pa.concat_arrays(
            [self._special_ids, self.merges.encode(distinct.dictionary)]
        )
        merged_places = pa.array(
            np.arange(len(self._special_ids), len(encodings), dtype=np.int32)
        )
        places = pc.coalesce(
            pc.index_in(distinct.dictionary, self._special_texts), merged_places
        )
        return encodings.take(places.take(distinct.indices))


class StreamEncoder:
    """Turns chunks of bytes, with their pre-token starts marked, into token ids."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self.pending = np.empty(0, np.uint8)
        self._pending_starts = np.empty(0, bool)

    def feed(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The ids that this chunk makes final. Less than the lookahead and one token stay pending."""
        self.pending = np.concatenate([self.pending, data])
        self._pending_starts = np.concatenate([self._pending_starts, starts])
        return self._emit(len(self.pending) - self._vocabulary.lookahead)

    def finish(self) -> np.ndarray:
        """The remaining ids at the end of the stream."""
        return self._emit(len(self.pending))

    def _emit(self, stable_bytes: int) -> np.ndarray:
        # No merge crosses a final token boundary, so what follows one merges like a new pre-token.
        self._pending_starts[:1] = True
        offsets = np.append(np.flatnonzero(self._pending_starts), len(self.pending))
        ids = (
            self._vocabulary.encode(strings_from_buffers(self.pending, offsets))
            .flatten()
            .to_numpy()
        )
        ends = lengths_to_offsets(self._vocabulary.sizes[ids])
        count = np.searchsorted(ends[1:], stable_bytes, "right")
        self.pending = self.pending[ends[count] :].copy()
        self._pending_starts = self._pending_starts[ends[count] :].copy()
        return ids[:count]


class StreamDecoder:
    """Turns token ids into text. Its state is the up to three bytes of an unfinished character."""

    def __init__(self, spellings: pa.Array):
        self._spellings, self.pending = spellings, b""

    def feed(self, ids: pa.Array) -> str:
        """The characters that these ids complete."""
        numbers = ids.drop_null().to_numpy()
        known = numbers[(numbers >= 0) & (numbers < len(self._spellings))]
        return self._advance(
            byte_view(self._spellings.take(known))[0].tobytes(), final=False
        )

    def finish(self) -> str:
        """U+FFFD if the stream ends within a character. The decoder can then start anew."""
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self.pending + data
        text, used = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[used:]
        return text


def encode_texts(
    texts: pa.Array, vocabulary: ByteVocabulary, chunk_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Stream texts, end to end, through one encoder and give each its list of ids."""
    data, offsets = byte_view(texts)
    encoder = StreamEncoder(vocabulary)
    emitted = [
        encoder.feed(*chunk)
        for chunk in vocabulary.splitter.chunks(data, offsets, chunk_bytes)
    ]
    ids = np.concatenate([*emitted, encoder.finish()])
    return lists_from_buffers(
        ids, np.searchsorted(vocabulary.sizes[ids].cumsum(), offsets, "right")
    )
