"""Versioned outputs that are replaced atomically without a transactional table format.

Spark's overwrite mode deletes the old files first, so a job that fails mid-write loses the table.
Here every write goes to a new numbered folder and is committed by creating a marker file.
Readers never see a partial version, and nothing is deleted. Each output must have a single writer.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from firstrung.operators.joins import split_by_bloom_filter
from firstrung.sources import catalog, files
from firstrung.sources.schemas import LONG, record

FINISHED_MARKER = "_FINISHED"
FULL, PATCH = "full", "patch"
_BUCKETS_MARKER, _PIN = "_BUCKETS-", "_PINNED"
_VERSION_NAME = re.compile(r"(\d+)-(\w+)-\w+")
_VERSION, _WITHDRAWN = "_version", "_withdrawn"


class Version(NamedTuple):
    """A single committed write."""

    number: int
    kind: str
    path: str

    @property
    def name(self) -> str:
        """The name of the version folder."""
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """The versions of one output, stored in folders named ``<number>-<kind>-<attempt>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, checking their commit markers lazily."""
        for name in reversed(files.list_folder(self.spark, self.folder)):
            match = _VERSION_NAME.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and files.exists(self.spark, f"{path}/{FINISHED_MARKER}"):
                yield Version(int(match[1]), match[2], path)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self.newest_first())

    def current(self) -> list[Version]:
        """Return the latest full version followed by its patches, or an empty list before the first write."""
        current_versions = []
        for version in self.newest_first():
            current_versions.append(version)
            if version.kind == FULL:
                return current_versions[::-1]
        return []

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, for a retention policy to expire."""
        current = self.current()
        return [
            version.path
            for version in self.versions()
            if current and version.number < current[0].number
        ]

    def exists(self) -> bool:
        """Return whether a full version has been committed."""
        return bool(self.current())

    def location(self) -> str:
        """Return the path of the latest full version."""
        return self._required()[0].path

    def publish(
        self,
        write_fn: Callable[[Version], None],
        kind: str = FULL,
        number: int | None = None,
    ) -> str:
        """Write a new version with ``write_fn``, commit it and return its path.

        Passing an explicit version ``number`` gives exactly-once writes: the write is skipped if
        that version or a later one is already committed.
        """
        latest = next(self.newest_first(), None)
        if number is None:
            number = latest.number + 1 if latest else 0
        elif latest and latest.number >= number:
            return latest.path
        version = Version(
            number, kind, f"{self.folder}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(version)
        files.touch(self.spark, f"{version.path}/{FINISHED_MARKER}")
        return version.path

    def _required(self) -> list[Version]:
        current = self.current()
        if not current:
            raise FileNotFoundError(f"Nothing has been saved in {self.folder} yet")
        return current


class SavedTable(VersionedFolder):
    """A versioned Parquet table that supports full overwrites and upserts by key.

    An upsert writes only the rows of the affected keys, as a patch, so its cost scales with the
    batch size rather than the table size. Once ``max_patches`` have accumulated, the next write
    compacts them into a new full version.

    Reads join the patched keys to the full version. If there are too many keys to broadcast, set
    ``buckets``: the full version is then bucketed by key and never shuffled. Later full versions
    inherit the bucket count unless it is overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        buckets: int | None = None,
        max_patches: int = 64,
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self.max_patches = max_patches
        self._last_written: StructType | None = None

    def write(self, df: DataFrame, number: int | None = None) -> "SavedTable":
        """Overwrite the table with a new full version."""
        current = self.current()
        buckets = self.buckets or (self._buckets_of(current[0]) if current else None)

        def write_full(version: Version) -> None:
            if buckets:
                catalog.write_bucketed(df, version.path, self.key, buckets)
                files.touch(self.spark, f"{version.path}/{_BUCKETS_MARKER}{buckets}")
            else:
                df.write.parquet(version.path)

        self._last_written = df.schema
        self.publish(write_full, FULL, number)
        return self

    def replace(
        self,
        df: DataFrame,
        withdraw: DataFrame | None = None,
        number: int | None = None,
    ) -> "SavedTable":
        """Upsert ``df``, replacing all existing rows for its keys and creating the table if needed.

        Existing rows for the keys in ``withdraw`` are deleted even if ``df`` has no rows for them.
        """
        if not self.key:
            raise ValueError(
                f"The table in {self.folder} has no key to replace rows by"
            )
        current = self.current()
        if not current:
            return self.write(df, number)
        self._last_written = df.schema
        patch_df = df.withColumn(_WITHDRAWN, lit(False))
        if withdraw is not None:
            tombstones_df = (
                withdraw.select(*self.key).distinct().withColumn(_WITHDRAWN, lit(True))
            )
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(current) > self.max_patches:
            unchanged_df = self.read().join(
                patch_df.select(*self.key).distinct(), self.key, "left_anti"
            )
            return self.write(df.unionByName(unchanged_df), number)

        def write_patch(version: Version) -> None:
            patch_df.withColumn(
                _VERSION, lit(version.number).cast("long")
            ).write.parquet(version.path)

        self.publish(write_patch, PATCH, number)
        return self

    def suspects(self, keys: DataFrame) -> DataFrame:
        """Return all rows that match ``keys``, plus any Bloom filter false positives."""
        return split_by_bloom_filter(self.read(), keys)[0]

    def remove(
        self, keys: DataFrame, candidates_df: DataFrame | None = None
    ) -> "SavedTable":
        """Delete all rows that match ``keys``, so that no current data file contains them.

        To avoid repeating the search, pass the result of :meth:`suspects` for the same keys as
        ``candidates_df``. It must have been materialized since the last write.
        """
        bloom_matches_df, unmatched_df = split_by_bloom_filter(self.read(), keys)
        candidates_df = bloom_matches_df if candidates_df is None else candidates_df
        if (
            len(self.current()) == 1
            and candidates_df.join(keys, keys.columns, "left_semi").isEmpty()
        ):
            return self
        return self.write(
            unmatched_df.unionByName(
                candidates_df.join(keys, keys.columns, "left_anti")
            )
        )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        full_version, *patches = self._required()
        schema = self.schema or self._last_written
        base_df = (
            self.spark.read.schema(schema) if schema else self.spark.read
        ).parquet(full_version.path)
        if buckets := self._buckets_of(full_version):
            base_df = catalog.read_bucketed(
                self.spark, full_version.path, base_df.schema, self.key, buckets
            )
        if not patches:
            return base_df
        patch_schema = record(
            *base_df.schema, **{_WITHDRAWN: BooleanType(), _VERSION: LONG}
        )
        patch_df = self.spark.read.schema(patch_schema).parquet(
            *(patch.path for patch in patches)
        )
        latest_versions_df = patch_df.groupBy(*self.key).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        if len(patches) > 1:
            patch_df = patch_df.join(
                latest_versions_df, [*self.key, _VERSION], "left_semi"
            )
        if buckets:
            # Co-partition the patched keys with the buckets. A shuffle hash join avoids sorting each bucket.
            latest_versions_df = latest_versions_df.repartition(
                buckets, *self.key
            ).hint("shuffle_hash")
        unchanged_df = base_df.join(latest_versions_df, self.key, "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            patch_df.filter(~col(_WITHDRAWN)).select(*base_df.columns)
        )

    def _buckets_of(self, version: Version) -> int | None:
        markers = (
            files.glob_paths(self.spark, version.path, f"{_BUCKETS_MARKER}*")
            if self.key
            else []
        )
        return int(markers[0].rpartition("-")[2]) if markers else None


class Snapshot(VersionedFolder):
    """A permanently retained full version of a table. Versions are immutable, so only its name is stored."""

    def __init__(self, table: SavedTable, folder: str):
        super().__init__(table.spark, folder)
        self.table = table

    def take(self) -> None:
        """Pin the current table version, or record that none exists yet. Only the first call takes effect."""
        current = self.table.current()
        if len(current) > 1:
            raise ValueError(
                f"The table in {self.table.folder} has patches, so no one version holds it"
            )
        if current:
            self.publish(
                lambda pin: files.write_text(
                    self.spark, f"{pin.path}/{_PIN}", current[0].name
                ),
                number=0,
            )
        else:
            self.publish(lambda pin: None, kind="nothing", number=0)

    def pinned(self) -> str:
        """Return the path of the pinned version's Parquet files."""
        return f"{self.table.folder}/{files.read_text(self.spark, f'{self.location()}/{_PIN}')}"

    def read(self) -> DataFrame:
        """Read the table as of this snapshot."""
        return self.spark.read.schema(self.table.schema).parquet(self.pinned())
