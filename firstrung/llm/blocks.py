"""NumPy views of Arrow data, split into blocks to bound per-task memory usage."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target number of text bytes a task processes at a time.
TEXT_BLOCK = 4 << 20


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array, like :func:`byte_view`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lists_from_buffers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal rows, plus the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def block_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Partition all rows into near-equal blocks that exceed ``size`` by at most one row. Rows are never split."""
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // size + 2)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(offsets, target_offsets), len(offsets) - 1]
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into row slices of about ``TEXT_BLOCK`` bytes."""
    return block_slices(byte_view(texts)[1], TEXT_BLOCK)
