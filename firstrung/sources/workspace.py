"""Storage layout for all job outputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstrung.functions.dates import checked_stamp
from firstrung.operators.joins import lookup_join
from firstrung.session import new_scratch_path
from firstrung.sources import files, schemas
from firstrung.sources.archive import Archive
from firstrung.sources.csv_files import CsvLayout
from firstrung.sources.saved import (
    FINISHED_MARKER,
    FULL,
    SavedTable,
    Snapshot,
    VersionedFolder,
)


class Workspace:
    """An output folder shared by successive incremental runs.

    ``root`` defaults to a new, empty folder in the cluster's shared scratch space. ``buckets``
    applies to the tables keyed by uuid; see :class:`SavedTable`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.buckets = buckets
        self.root = files.qualify_path(
            spark, root or new_scratch_path(spark, "workspace")
        )
        self.master = self.table("master", schemas.MASTER, key=["uuid"])
        self.batch_archive = Archive(spark, f"{self.root}/batch_archive")
        self.batch_log = Archive(spark, f"{self.root}/batch_log")
        self.observation_archive = Archive(spark, f"{self.root}/observation_archive")
        self.rejected_observations = Archive(
            spark, f"{self.root}/rejected_observations"
        )
        self.file_records = self.table("file_records", key=["file_name"])
        self.damaged_records = self.table("damaged_records", key=["file_name"])
        self.rejected_records = self.table("rejected_records", key=["file_name"])
        self.clean = self.table("clean", schemas.CLEAN)
        self.blocked = self.table("blocked")

    @cached_property
    def live(self) -> "Workspace":
        """The workspace for streaming outputs, so that streams and batch jobs never write to the same table."""
        return Workspace(self.spark, f"{self.root}/live", self.buckets)

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> SavedTable:
        """Return the table stored in the subfolder ``name``."""
        buckets = self.buckets if list(key) == ["uuid"] else None
        return SavedTable(self.spark, f"{self.root}/{name}", schema, key, buckets)

    def without_blocked(self, df: DataFrame) -> DataFrame:
        """Filter out the postings whose uuid has been blocked by a takedown."""
        return (
            lookup_join(df, self.blocked.read(), ["uuid"], "left_anti")
            if self.blocked.exists()
            else df
        )

    def run_record(self, run_timestamp: str) -> VersionedFolder:
        """Return the completion record of a cleaning run, which exists only once the run has finished."""
        return VersionedFolder(
            self.spark, f"{self.root}/runs/{checked_stamp(run_timestamp)}"
        )

    def snapshot(self, run_timestamp: str) -> Snapshot:
        """Return the snapshot of the clean table that the given run replaced."""
        return Snapshot(
            self.clean, f"{self.root}/snapshots/{checked_stamp(run_timestamp)}"
        )

    def snapshot_stamps(self) -> list[str]:
        """Return the run timestamps of the committed snapshots, oldest first."""
        markers = files.glob_paths(
            self.spark, self.root, f"snapshots/*/*-{FULL}-*/{FINISHED_MARKER}"
        )
        return sorted({marker.split("/")[-3] for marker in markers})

    def superseded(self) -> list[str]:
        """Return the superseded, unpinned version folders of all outputs, for a retention policy to expire."""
        patterns = (f"{'*/' * depth}{FINISHED_MARKER}" for depth in (2, 3, 4))
        markers = (
            marker
            for pattern in patterns
            for marker in files.glob_paths(self.spark, self.root, pattern)
        )
        output_paths = sorted({marker.rsplit("/", 2)[0] for marker in markers})
        archives = {
            archive.folder: archive
            for workspace in (self, self.live)
            for archive in workspace._archives()
        }
        pinned_paths = {
            self.snapshot(run_timestamp).pinned()
            for run_timestamp in self.snapshot_stamps()
        }
        folders = (
            archives.get(folder) or VersionedFolder(self.spark, folder)
            for folder in output_paths
        )
        return [
            path
            for folder in folders
            for path in folder.superseded()
            if path not in pinned_paths
        ]

    def _archives(self) -> list[Archive]:
        return [
            self.batch_archive,
            self.batch_log,
            self.observation_archive,
            self.rejected_observations,
        ]

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned folder of a fitted model."""
        return VersionedFolder(self.spark, f"{self.root}/models/{name}")

    def model_quality(self, name: str) -> SavedTable:
        """Return the table of a model's evaluation metrics on held-out data."""
        return self.table(f"models/{name}/quality")

    def exports(self, name: str) -> VersionedFolder:
        """Return the versioned CSV exports of a dataset; ``location()`` points to the current one."""
        return VersionedFolder(self.spark, f"{self.root}/exports/{name}")

    def export(self, name: str, df: DataFrame, layout: CsvLayout) -> str:
        """Publish ``df`` as CSV, superseding the previous export, and return its path."""
        return self.exports(name).publish(
            lambda version: layout.write(df, version.path)
        )
