"""Jobs that ingest postings into the master table from responses, observations or archived files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    monotonically_increasing_id,
    when,
)

from firstrung.operators.joins import lookup_join, split_by_bloom_filter
from firstrung.operators.lineage import checkpoint, stage
from firstrung.plans.ingest import master, pages
from firstrung.rules import MAX_PAGES
from firstrung.session import side_by_side
from firstrung.sources import batch_files, schemas
from firstrung.sources.csv_files import STRICT_OPTIONS, CsvOptions
from firstrung.sources.saved import SavedTable
from firstrung.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Rows per chunk when checking whether the input's batches are contiguous.
_CHUNK_ROWS = 1024


def ingest_responses(
    responses: DataFrame,
    workspace: Workspace,
    seed: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Archive and log each batch of landed responses, upsert its postings and return the master.

    ``seed`` initialises the master if the workspace has none. The master is written last, so
    retrying an interrupted run counts the same postings as new.
    """
    decoded = checkpoint(
        _invalidate_blocked_postings(
            pages.decode_pages(responses, max_pages), workspace
        )
    )
    valid_postings = pages.accepted_postings(decoded).filter(master.is_valid())
    side_by_side(
        workspace.spark,
        lambda: archive_batches(decoded, workspace),
        lambda: log_batches(
            master.build_run_log(decoded, _read_master_or_seed(workspace, seed)),
            workspace,
        ),
    )
    return upsert_postings(
        master.get_latest_valid_postings(valid_postings, pages.PAGE_ARRIVAL_ORDER),
        workspace,
        seed,
    )


def archive_batches(decoded: DataFrame, workspace: Workspace) -> None:
    """Archive each batch's valid postings, replacing any previously archived for that batch.

    Rows are sorted so that reading one batch skips most row groups.
    """
    valid_postings = pages.accepted_postings(decoded).filter(master.is_valid())
    workspace.batch_archive.replace(
        valid_postings.sortWithinPartitions(*pages.PAGE_ARRIVAL_ORDER), withdraw=decoded
    )


def log_batches(entries: DataFrame, workspace: Workspace) -> None:
    """Add batches to the run log and warn about failures. An identical replay keeps its existing entry."""
    if workspace.batch_log.exists():
        entries = master.changed_log_entries(entries, workspace.batch_log.read())
    entries = checkpoint(entries)
    workspace.batch_log.replace(entries)
    if failed_count := entries.filter("failed").count():
        log.warning(
            "%d batches failed and added nothing; see %s",
            failed_count,
            workspace.batch_log.folder,
        )


def upsert_postings(
    updates: DataFrame, workspace: Workspace, seed: DataFrame | None = None
) -> DataFrame:
    """Upsert one row per uuid and return the master. After the first run only updates are written."""
    return _upsert(workspace.master, workspace.without_blocked(updates), seed)


def rewrite_master(
    observations: DataFrame, workspace: Workspace, seed: DataFrame | None = None
) -> DataFrame:
    """Merge observations and rewrite the entire master, recording each row's ``merge_action``."""
    updates = workspace.without_blocked(master.get_latest_valid_postings(observations))
    existing = _read_master_or_seed(workspace, seed)
    merged = master.upsert_with_actions(
        updates.limit(0) if existing is None else existing, updates
    )
    return workspace.spark.read.schema(merged.schema).parquet(
        workspace.master.write(merged).location()
    )


def archive_observations(observations: DataFrame, workspace: Workspace) -> None:
    """Archive valid observations by batch and quarantine invalid ones with their ``verdict``.

    A redelivered batch replaces its rows in both tables, even if it now has no rows for one of them.
    ``observations`` is scanned several times, which is cheaper than materializing it.
    """
    validated = _deduplicate_by_batch(
        observations.select(*schemas.OBSERVATION.names)
    ).withColumn("verdict", master.verdict())
    is_valid = col("verdict") == "valid"
    accepted = workspace.without_blocked(validated.filter(is_valid).drop("verdict"))
    side_by_side(
        workspace.spark,
        lambda: workspace.observation_archive.replace(accepted, withdraw=observations),
        lambda: workspace.rejected_observations.replace(
            validated.filter(~is_valid), withdraw=observations
        ),
    )


def import_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Load archived CSV files into a typed table and save malformed records to a separate table."""
    records = checkpoint(batch_files.split_records(files))
    side_by_side(
        workspace.spark,
        lambda: workspace.file_records.replace(
            batch_files.typed_records(records), withdraw=files
        ),
        lambda: workspace.damaged_records.replace(
            batch_files.damaged_records(records), withdraw=files
        ),
    )
    return workspace.file_records.read()


def replay_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Save and return a rebuilt master, equivalent to upserting the archived files in order.

    List columns remain strings and ``file_name`` records each row's source file. The live master
    is not modified.
    """
    return (
        workspace.table("rebuilt_master").write(master.master_from_files(files)).read()
    )


def restore_master(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Create the workspace's master from archived files using :func:`ingest_files`."""
    if workspace.master.exists():
        raise FileExistsError(
            f"{workspace.root} has a master already, and old files would overwrite its newer rows"
        )
    return ingest_files(files, workspace).drop("file_name")


def ingest_files(
    files: DataFrame,
    workspace: Workspace,
    seed: DataFrame | None = None,
    options: CsvOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Upsert records from CSV files and return the master with each row's source ``file_name``.

    List literals are parsed into arrays. Records that are corrupt, invalid or contain a malformed
    list are quarantined with their ``verdict`` and never overwrite existing rows.
    """
    records = checkpoint(master.validate_records(files, options))
    is_valid = col("verdict") == "valid"
    rejected = records.filter(~is_valid).select(
        *master.FILE_ARRIVAL_ORDER, "verdict", "record"
    )
    workspace.rejected_records.replace(rejected, withdraw=files)
    updates = workspace.without_blocked(
        master.get_latest_valid_postings(
            records.filter(is_valid), master.FILE_ARRIVAL_ORDER
        )
    )
    master_with_source = workspace.table(
        "master", schemas.record(*schemas.MASTER, file_name=schemas.TEXT), key=["uuid"]
    )
    return _upsert(master_with_source, updates, seed)


def _deduplicate_by_batch(observations: DataFrame) -> DataFrame:
    """Deduplicate on ``ARRIVAL_ORDER``, clustering rows so that reading one batch skips most row groups.

    If the input batches are already contiguous, only potential duplicates are shuffled.
    """
    to_shuffle = observations
    passthrough = observations.limit(0)
    if _are_batches_contiguous(observations):
        duplicate_keys = (
            observations.groupBy(*master.ARRIVAL_ORDER)
            .count()
            .filter("count > 1")
            .drop("count")
        )
        to_shuffle, passthrough = split_by_bloom_filter(
            observations, stage(duplicate_keys)
        )
    deduplicated = to_shuffle.repartitionByRange(*master.ARRIVAL_ORDER).dropDuplicates(
        list(master.ARRIVAL_ORDER)
    )
    return passthrough.union(
        checkpoint(deduplicated.sortWithinPartitions(*master.ARRIVAL_ORDER))
    )


def _are_batches_contiguous(df: DataFrame) -> bool:
    """Estimate whether each batch's rows are contiguous.

    Contiguous batches yield fewer distinct (batch, chunk) pairs than the batch count plus the chunk count.
    """
    chunk_id = floor(monotonically_increasing_id() / _CHUNK_ROWS).alias("stretch")
    counts = count("*"), count_distinct("batch_id") + count_distinct("stretch")
    pair_count, contiguous_bound = (
        df.select("batch_id", chunk_id).distinct().agg(*counts).first()
    )
    return pair_count <= 2 * contiguous_bound


def _upsert(table: SavedTable, updates: DataFrame, seed: DataFrame | None) -> DataFrame:
    if seed is not None and not table.exists():
        return table.write(
            master.upsert_master(
                seed, updates, extra=table.schema.names[len(schemas.MASTER) :]
            )
        ).read()
    return table.replace(updates.select(*table.schema.names)).read()


def _invalidate_blocked_postings(decoded: DataFrame, workspace: Workspace) -> DataFrame:
    """Set ``uuid`` to null for blocked postings, so that they count as fetched but fail validation."""
    if not workspace.blocked.exists():
        return decoded
    joined = lookup_join(
        decoded,
        workspace.blocked.read().select("uuid", "blocking_review_id"),
        ["uuid"],
        "left",
    )
    unblocked_uuid = when(col("blocking_review_id").isNull(), col("uuid"))
    return joined.withColumn("uuid", unblocked_uuid).drop("blocking_review_id")


def _read_master_or_seed(
    workspace: Workspace, seed: DataFrame | None
) -> DataFrame | None:
    return workspace.master.read() if workspace.master.exists() else seed
