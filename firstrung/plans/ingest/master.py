"""Validate incoming postings and upsert them into the master table, keeping the latest by arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    struct,
    when,
)

from firstrung.operators.ordering import with_running_total
from firstrung.operators.ranking import last_per_key
from firstrung.sources import schemas
from firstrung.sources.batch_files import (
    master_columns,
    record_text,
    split_records,
    typed_records,
)
from firstrung.sources.csv_files import MASTER_CSV, STRICT_OPTIONS, CsvOptions

# Sort keys that define the arrival order of observations and of archived file records.
ARRIVAL_ORDER = ("batch_id", "seq")
FILE_ARRIVAL_ORDER = ("file_name", "record_no")


def is_valid() -> Column:
    """Check whether a posting has a uuid and a maximum salary greater than its minimum."""
    return col("uuid").isNotNull() & (col("salary_maximum") > col("salary_minimum"))


def verdict() -> Column:
    """Return a posting's validation status: ``valid`` or the first rejection reason."""
    min_salary = col("salary_minimum")
    max_salary = col("salary_maximum")
    return (
        when(is_valid(), "valid")
        .when(col("uuid").isNull(), "no_uuid")
        .when(max_salary == min_salary, "fixed_salary")
        .when(max_salary < min_salary, "reversed_salary")
        .otherwise("no_salary")
    )


def get_latest_valid_postings(
    postings: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest valid record per posting by arrival order, ignoring edit and scrape timestamps."""
    return last_per_key(postings.filter(is_valid()), ["uuid"], arrival_order)


def master_from_files(
    batch_files: DataFrame, options: CsvOptions = STRICT_OPTIONS
) -> DataFrame:
    """Build the master as if archived CSV files were upserted in order. List columns remain strings."""
    records = get_latest_valid_postings(
        typed_records(split_records(batch_files, options), options), FILE_ARRIVAL_ORDER
    )
    return records.select(*schemas.MASTER.names, "file_name")


def validate_records(
    batch_files: DataFrame, options: CsvOptions = STRICT_OPTIONS
) -> DataFrame:
    """Parse CSV records into postings with array columns and a validation status in ``verdict``.

    Besides the values from :func:`verdict`, the status can be ``damaged``, for a record that cannot
    be split into fields, or ``malformed_list``. Invalid records also keep their text in ``record``.
    """
    typed = split_records(batch_files, options).select(
        *FILE_ARRIVAL_ORDER, "intact", "fields", *master_columns(options)
    )
    non_null_flags = [col(name).isNotNull() for name in MASTER_CSV.list_columns]
    postings = MASTER_CSV.with_lists(typed.withColumn("given", array(*non_null_flags)))
    status = (
        when(~col("intact"), "damaged")
        .when(is_valid() & (col("given") != array(*non_null_flags)), "malformed_list")
        .otherwise(verdict())
    )
    text = when(col("verdict") != "valid", record_text()).alias("record")
    return postings.withColumn("verdict", status).select(
        *FILE_ARRIVAL_ORDER, *schemas.MASTER.names, "verdict", text
    )


def upsert_master(
    master: DataFrame, updates: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``updates``, which has one row per uuid, into the master.

    Only the updated keys are joined, so a small update does not shuffle the master. The ``extra``
    columns are carried over from ``updates`` and are null in all other rows.
    """
    unchanged = master.join(updates, "uuid", "left_anti").select(*schemas.MASTER.names)
    return unchanged.unionByName(
        updates.select(*schemas.MASTER.names, *extra), allowMissingColumns=True
    )


def upsert_with_actions(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert like :func:`upsert_master`, adding a ``merge_action`` of ``inserted``, ``replaced`` or ``untouched``."""
    posting = struct(*(name for name in schemas.MASTER.names if name != "uuid"))
    old = master.select("uuid", posting.alias("old"))
    new = updates.select("uuid", posting.alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "untouched")
        .otherwise("replaced")
    )
    merged = old.join(new, "uuid", "full").withColumn("row", coalesce("new", "old"))
    return merged.select("uuid", "row.*", action.alias("merge_action"))


def batch_counts(decoded: DataFrame) -> DataFrame:
    """Return a failure flag and the fetched and valid posting counts for each batch of decoded pages."""
    return decoded.groupBy("batch_id").agg(
        bool_or(col("outcome") == "error").alias("failed"),
        count("place").alias("fetched_count"),
        count_if(is_valid()).alias("valid_count"),
    )


def build_run_log(decoded: DataFrame, master: DataFrame | None) -> DataFrame:
    """Extend :func:`batch_counts` with the postings each batch added and the resulting master row count.

    The last column is ``added_uuids``. ``decoded`` is scanned twice, so checkpoint it first.
    """
    first_seen = (
        decoded.filter(is_valid())
        .groupBy("uuid")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    stored_count = 0
    if master is not None:
        first_seen = first_seen.join(master, "uuid", "left_anti")
        stored_count = master.count()
    added = first_seen.groupBy("batch_id").agg(
        count("*").alias("added_count"), sort_array(collect_list("uuid")).alias("uuids")
    )
    run_log = (
        batch_counts(decoded).join(added, "batch_id", "left").fillna({"added_count": 0})
    )
    with_totals = with_running_total(
        run_log, ["batch_id"], "added_count", "master_size"
    )
    output_cols = {
        "master_size": col("master_size") + stored_count,
        "added_uuids": coalesce("uuids", array()),
    }
    return with_totals.withColumns(output_cols).drop("uuids")


def changed_log_entries(entries: DataFrame, existing_log: DataFrame) -> DataFrame:
    """Return the log entries for batches that are new or were redelivered with different pages.

    Postings added by a batch's first delivery are already in the master, but stay attributed to that batch.
    """
    previous_entries = existing_log.join(entries, "batch_id", "left_semi")
    if "added_uuids" in entries.columns:
        previously_added = previous_entries.select(
            "batch_id", col("added_uuids").alias("before")
        )
        added_uuids = sort_array(
            array_union("added_uuids", coalesce("before", array()))
        )
        totals = {
            "added_uuids": added_uuids,
            "added_count": size(added_uuids).cast("long"),
        }
        entries = (
            entries.join(previously_added, "batch_id", "left")
            .withColumns(totals)
            .drop("before")
        )
    compare_cols = [
        name for name in entries.columns if name not in ("master_size", "added_uuids")
    ]
    return entries.join(previous_entries, compare_cols, "left_anti")
