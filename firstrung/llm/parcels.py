"""Shuffle large numbers of small records as a few compressed rows.

One Spark row per word produces shuffle files several times the size of the corpus. Instead, each
task holds its records in one integer matrix, with a row per field, and Spark shuffles one *payload*
per destination. The first field of every record is its *address*: the id of its destination group.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstrung.llm.blocks import run_offsets
from firstrung.session import shuffle_partitions

PAYLOAD_SCHEMA = "address int, parcel binary"


def pack(records: np.ndarray) -> bytes:
    """Compress one or more records into a binary payload.

    Sorted fields are delta-encoded; the others are stored as offsets from their minimum. Each byte
    plane of a field is compressed separately, and all-zero planes are omitted.
    """
    records = np.asarray(records, np.int64)
    min_values = records.min(axis=1)
    is_sorted = (records[:, 1:] >= records[:, :-1]).all(axis=1)
    encoded = np.subtract(records, min_values[:, None], order="C")
    for field in np.flatnonzero(is_sorted):
        np.subtract(records[field, 1:], records[field, :-1], out=encoded[field, 1:])
    used_bits = np.bitwise_or.reduce(encoded, axis=1)
    planes = encoded.view(np.uint8)
    header = np.concatenate([records.shape, min_values, is_sorted, used_bits]).tobytes()
    codec = pa.Codec("zstd")
    frames = (
        codec.compress(planes[i // 8, i % 8 :: 8].copy())
        for i in np.flatnonzero(used_bits.view(np.uint8))
    )
    return b"".join([header, *frames])


def unpack(payload: bytes) -> np.ndarray:
    """Decompress a payload created by :func:`pack` into its record matrix."""
    num_fields, num_records = np.frombuffer(payload, np.int64, 2).tolist()
    min_values, is_sorted, used_bits = np.frombuffer(
        payload, np.int64, 3 * num_fields, offset=16
    ).reshape(3, num_fields)
    records = np.zeros((num_fields, num_records), np.int64)
    plane_indices = np.flatnonzero(used_bits.view(np.uint8))
    planes = pa.decompress(
        payload[16 + 24 * num_fields :], len(plane_indices) * num_records, "zstd"
    )
    for i, plane in zip(
        plane_indices, np.frombuffer(planes, np.uint8).reshape(-1, num_records)
    ):
        records.view(np.uint8)[i // 8, i % 8 :: 8] = plane
    for field in np.flatnonzero(is_sorted & (used_bits != 0)):
        np.cumsum(records[field], out=records[field])
    for field in np.flatnonzero(min_values):
        records[field] += min_values[field]
    return records


def unpack_all(payloads: Iterable[pa.Scalar]) -> np.ndarray:
    """Unpack a non-empty column of payloads and concatenate their records."""
    return np.concatenate([unpack(payload.as_py()) for payload in payloads], axis=1)


def hash_to_addresses(keys: np.ndarray, num_addresses: int) -> np.ndarray:
    """Hash each 64-bit key to an address, distributing even highly regular keys uniformly."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes * np.uint64(num_addresses) >> np.uint64(32)).view(np.int64)


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return enough shards to hold ``total_size`` at ``shard_size`` each, as a multiple of the partition count."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * (total_size // (num_partitions * shard_size) + 1)


def apply_by_address(
    payloads: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition rows by ``address`` and apply ``func`` to each address group."""
    partitioned = payloads.repartitionById(
        shuffle_partitions(payloads.sparkSession), "address"
    )
    return partitioned.groupBy("address").applyInArrow(
        lambda table: func(table), schema
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to addresses 0 through ``addresses`` - 1.

    A block of records is split into at most ``fan_out`` payloads, so payloads stay large at any
    scale. With more addresses than that, a payload goes to an intermediate address in its target
    range and is split again there: each shuffle multiplies the reachable addresses by ``fan_out``.
    """

    addresses: int
    fan_out: int = 4096

    def send(self, records: np.ndarray) -> pa.Table:
        """Pack records into a ``PAYLOAD_SCHEMA`` table. Runs inside a task."""
        return self._divide(records, self._ranges()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle and split payloads from :meth:`send` until each one's address matches all its records."""
        for width in self._ranges()[1:]:
            payloads = apply_by_address(
                payloads, partial(self._forward, width=width), PAYLOAD_SCHEMA
            )
        return payloads

    def _ranges(self) -> list[int]:
        """Return the width of the address range that a payload may span before each shuffle."""
        widths = [1]
        while widths[0] * self.fan_out < self.addresses:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _forward(self, table: pa.Table, width: int) -> pa.Table:
        return self._divide(unpack_all(table["parcel"]), width)

    def _divide(self, records: np.ndarray, width: int) -> pa.Table:
        range_ids = (records[0] // width).astype(np.min_scalar_type(self.addresses))
        order = np.argsort(range_ids, kind="stable")
        is_sorted = (range_ids[1:] >= range_ids[:-1]).all()
        addresses, payloads = [], []
        for start, stop in pairwise(run_offsets(range_ids[order])):
            batch = (
                records[:, start:stop]
                if is_sorted
                else records.take(order[start:stop], axis=1)
            )
            # The sum spreads senders across the range and is deterministic across task retries.
            range_start = batch[0, 0] // width * width
            addresses.append(
                range_start + batch[0].sum() % min(width, self.addresses - range_start)
            )
            payloads.append(pack(batch))
        return pa.table(
            {
                "address": pa.array(addresses, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )
