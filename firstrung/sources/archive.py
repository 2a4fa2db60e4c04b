"""Segmented storage for a batch history that grows without bound and must never be fully rewritten."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract
from pyspark.sql.types import StructType

from firstrung.operators.joins import split_by_bloom_filter
from firstrung.sources import files
from firstrung.sources.saved import Version, VersionedFolder

_KIND = "segments"
_INDEX = "_SEGMENTS"
_SEGMENT = "_segment"

# Segments with at least this many rows are excluded from compaction.
_LARGE_SEGMENT_ROWS = 1_000_000

# Segments with at least this many rows are not re-sorted when rows are deleted from them.
_UNMOVED_ROWS = 50_000


class Segment(NamedTuple):
    """Metadata for an immutable Parquet directory under the archive root."""

    name: str
    first_batch: int
    last_batch: int
    rows: int


class Archive(VersionedFolder):
    """A segmented table of rows with a ``batch_id``. Each version lists its active segments.

    Each load is written as a new segment. Existing segments are rewritten only when rows are deleted
    from them, or when ``merge_from`` small segments of similar size accumulate. Size-tiered compaction
    multiplies segment size, so each row is compacted only a few times regardless of history length.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_from: int = 16):
        super().__init__(spark, folder)
        self.merge_from = merge_from

    def current(self) -> list[Version]:
        """Return a list containing the latest version, or an empty list before the first write."""
        latest = next(self.newest_first(), None)
        return [latest] if latest else []

    def segments(self) -> list[Segment]:
        """Return the active segments."""
        return self._index()[1] if self.exists() else []

    def superseded(self) -> list[str]:
        """Return the inactive segment directories, which a retention policy can expire."""
        paths = [
            path
            for version in self.versions()
            for path in files.glob_paths(self.spark, version.path, "[a-z]*")
        ]
        active_suffixes = tuple(f"/{segment.name}" for segment in self.segments())
        return [path for path in paths if not path.endswith(active_suffixes)]

    def read(self) -> DataFrame:
        """Read the current snapshot of all batches with a plain scan."""
        return self._rows(*self._index())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, scanning only the segments whose batch range includes it."""
        schema, segments = self._index()
        return self._rows(
            schema, _overlapping_segments(segments, batch_id, batch_id)
        ).filter(col("batch_id") == batch_id)

    def replace(self, df: DataFrame, withdraw: DataFrame | None = None) -> "Archive":
        """Insert ``df``, deleting existing rows of any batch that appears in ``df`` or ``withdraw``."""
        batch_ids = df.select("batch_id")
        batch_ids = (
            batch_ids
            if withdraw is None
            else batch_ids.union(withdraw.select("batch_id"))
        )
        if segments := self.segments():
            first_batch, last_batch = batch_ids.agg(
                F.min("batch_id"), F.max("batch_id")
            ).first()
            segments = (
                []
                if first_batch is None
                else _overlapping_segments(segments, first_batch, last_batch)
            )
        return self._advance(df.schema, df, batch_ids, segments)

    def suspects(self, keys: DataFrame) -> DataFrame:
        """Return candidate matches for ``keys``, each with its segment name.

        The Bloom filter may yield false positives but no false negatives. If there are multiple
        segments, only those with a match in their key columns are read in full.
        """
        schema, segments = self._index()
        if len(segments) > 1:
            segments = self._holding(schema, segments, keys)
        return self._suspects_in(schema, segments, keys)

    def remove(self, keys: DataFrame, candidates: DataFrame | None = None) -> "Archive":
        """Delete every row that matches a row of ``keys`` on all key columns.

        To avoid a second lookup, pass as ``candidates`` the result of :meth:`suspects` for the same
        keys, materialised since the last write.
        """
        schema, segments = self._index()
        return self._advance(schema, None, keys, segments, candidates)

    def _advance(
        self,
        schema: StructType,
        new_rows: DataFrame | None,
        delete_keys: DataFrame,
        segments_to_scan: list[Segment],
        candidates: DataFrame | None = None,
    ) -> "Archive":
        delete_keys = delete_keys.distinct()
        segments = self.segments()
        matched_segments = set(
            self._holding(schema, segments_to_scan, delete_keys, candidates)
        )
        segments_to_rewrite = sorted({*matched_segments, *self._piled_up(segments)})
        if not matched_segments.issuperset(segments_to_rewrite):
            # Precomputed candidates do not cover segments that are compacted without any deletes.
            candidates = None
        parts = {} if new_rows is None else {"delivered": new_rows}
        if segments_to_rewrite:
            # Write retained rows separately from new rows, or successive overlapping runs would rewrite ever more data.
            parts["carried"] = self._carried(
                schema, segments_to_rewrite, delete_keys, candidates
            )

        def write_version(version: Version) -> None:
            new_segments = [
                self._write_segment(df, f"{version.name}/{part}")
                for part, df in parts.items()
            ]
            active_segments = [
                segment
                for segment in [*segments, *new_segments]
                if segment.rows and segment not in segments_to_rewrite
            ]
            index = json.dumps(
                {"schema": schema.jsonValue(), "segments": active_segments}
            )
            files.write_text(self.spark, f"{version.path}/{_INDEX}", index)

        if parts:
            self.publish(write_version, _KIND)
        return self

    def _carried(
        self,
        schema: StructType,
        segments: list[Segment],
        delete_keys: DataFrame,
        candidates: DataFrame | None,
    ) -> DataFrame:
        """Return the retained rows. Small segments are merged and sorted by batch; large ones keep their order."""
        large_segments = [
            segment for segment in segments if segment.rows >= _UNMOVED_ROWS
        ]
        rows_to_sort = self._rows(
            schema, [segment for segment in segments if segment not in large_segments]
        )
        passthrough_rows = rows_to_sort.limit(0)
        if large_segments:
            possible_matches, passthrough_rows = split_by_bloom_filter(
                self._rows(schema, large_segments), delete_keys
            )
            if candidates is not None:
                possible_matches = candidates.filter(
                    col(_SEGMENT).isin([segment.name for segment in large_segments])
                ).drop(_SEGMENT)
            rows_to_sort = rows_to_sort.union(possible_matches)
        return passthrough_rows.unionByName(
            rows_to_sort.join(delete_keys, delete_keys.columns, "left_anti").orderBy(
                "batch_id"
            )
        )

    def _holding(
        self,
        schema: StructType,
        segments: list[Segment],
        keys: DataFrame,
        candidates: DataFrame | None = None,
    ) -> list[Segment]:
        if not segments:
            return []
        candidates = (
            self._suspects_in(schema, segments, keys)
            if candidates is None
            else candidates
        )
        matches = candidates.join(keys, keys.columns, "left_semi")
        matched_names = {
            row[_SEGMENT] for row in matches.select(_SEGMENT).distinct().collect()
        }
        return [segment for segment in segments if segment.name in matched_names]

    def _suspects_in(
        self, schema: StructType, segments: list[Segment], keys: DataFrame
    ) -> DataFrame:
        candidates, _ = split_by_bloom_filter(
            self._rows(schema, segments).withColumn(
                _SEGMENT, col("_metadata.file_path")
            ),
            keys,
        )
        return candidates.withColumn(
            _SEGMENT, regexp_extract(_SEGMENT, r"([^/]+/[^/]+)/[^/]+$", 1)
        )

    def _piled_up(self, segments: list[Segment]) -> list[Segment]:
        size_tiers = defaultdict(list)
        for segment in segments[:-1]:
            if segment.rows < _LARGE_SEGMENT_ROWS:
                size_tiers[int(math.log(segment.rows, self.merge_from))].append(segment)
        return next(
            (tier for tier in size_tiers.values() if len(tier) >= self.merge_from), []
        )

    def _write_segment(self, df: DataFrame, name: str) -> Segment:
        """Write a segment, collecting its statistics during the write to avoid reading it back."""
        observation = Observation()
        batch_bounds = F.min("batch_id").alias("first_batch"), F.max("batch_id").alias(
            "last_batch"
        )
        df.observe(observation, *batch_bounds, count("*").alias("rows")).write.parquet(
            f"{self.folder}/{name}"
        )
        return Segment(name, **observation.get)

    def _index(self) -> tuple[StructType, list[Segment]]:
        index = json.loads(files.read_text(self.spark, f"{self.location()}/{_INDEX}"))
        return StructType.fromJson(index["schema"]), [
            Segment(*entry) for entry in index["segments"]
        ]

    def _rows(self, schema: StructType, segments: Sequence[Segment]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{segment.name}" for segment in segments)
        )


def _overlapping_segments(
    segments: list[Segment], first_batch: int, last_batch: int
) -> list[Segment]:
    return [
        segment
        for segment in segments
        if segment.first_batch <= last_batch and first_batch <= segment.last_batch
    ]
