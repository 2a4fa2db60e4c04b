"""Row numbers, running totals and run-length encoding over sorted data too large for one task.

A window processes each of its partitions in a single task. These operators instead range-partition
the data into equally sized partitions, compute within each one, and adjust the result using a
summary of the preceding and following partitions. A hot key simply spans many partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from firstrung.operators.lineage import checkpoint
from firstrung.session import shuffle_partitions

SLICE, PLACE = "_slice", "_place"

# Mask for the bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_PLACE_BITS = (1 << 33) - 1

# Keys are counted in this many hash buckets per shuffle partition. A bucket is skewed if it
# holds more than this fraction of an average partition's rows.
_BUCKETS_PER_PARTITION, _CROWDED_SHARE = 64, 0.25


def sliced(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by a total ``order``, adding the partition ID ``SLICE`` and 0-based row index ``PLACE``.

    Range boundaries are sampled, so the result is checkpointed to ensure that all consumers,
    including retried tasks, see the same partitions.
    """
    return checkpoint(
        with_partition_positions(
            rows.repartitionByRange(*order).sortWithinPartitions(*order)
        )
    )


def with_partition_positions(rows: DataFrame) -> DataFrame:
    """Add the partition ID and row index without repartitioning. They are stable only once materialised."""
    row_index = monotonically_increasing_id().bitwiseAND(_PLACE_BITS)
    return rows.withColumns({SLICE: spark_partition_id(), PLACE: row_index})


def partition_offset(partitioned: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over all preceding partitions. Collects one value per shuffle partition."""
    totals = dict(partitioned.groupBy(SLICE).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[col(SLICE)]


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, following a total ``order``."""
    partitioned = sliced(rows, order)
    row_number = partition_offset(partitioned, lit(1)) + col(PLACE) + 1
    return partitioned.select(*rows.columns, row_number.alias(name))


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], amount_col: str, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column ``amount_col``, following a total ``order``."""
    partitioned = sliced(rows, order)
    local_total = F.sum(amount_col).over(Window.partitionBy(SLICE).orderBy(PLACE))
    running_total = partition_offset(partitioned, col(amount_col)) + local_total
    return partitioned.select(*rows.columns, running_total.alias(name))


def collapse_runs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``values``, sorted by ``order``, into runs.

    Returns the key, the values, a 1-based ``run_no``, ``run_length``, and the structs ``run_start``
    and ``next_start``, which hold the ``order`` columns of the first row of this run and the next.
    Rows with a null key are dropped. ``distinct`` deduplicates rows on key, order and values.

    Merging runs across partitions takes several shuffles, so only skewed keys are range-partitioned;
    the rest are shuffled once. ``rows`` is scanned three times, so checkpoint it if it is expensive.
    """
    rows = rows.select(key, *order, *values).filter(col(key).isNotNull())
    is_skewed = _is_skewed(rows, key)
    skewed_rows = (
        rows.filter(is_skewed).distinct() if distinct else rows.filter(is_skewed)
    )
    runs = _runs_within_partition(rows.filter(~is_skewed), key, order, values, distinct)
    return runs.unionByName(_runs_across_partitions(skewed_rows, key, order, values))


def _is_skewed(rows: DataFrame, key: str) -> Column:
    """Flag keys whose hash bucket is too large for one task. Collects at most a few values per shuffle partition."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(key), lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_counts = checkpoint(rows.groupBy(bucket.alias("bucket")).count())
    total_rows = bucket_counts.select(F.sum("count")).scalar()
    skewed_buckets = bucket_counts.filter(
        col("count") > total_rows * _CROWDED_SHARE / num_partitions
    )
    return bucket.isin([row.bucket for row in skewed_buckets.collect()])


def _runs_within_partition(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    distinct: bool,
) -> DataFrame:
    """Compute runs for keys that fit in one partition. All windows share one shuffle and one sort."""
    start, value = col("start"), col("value")
    key_window = Window.partitionBy(key).orderBy(start, value)
    rows = rows.repartition(key).select(
        key, struct(*order).alias("start"), struct(*values).alias("value")
    )
    rows = rows.withColumn("opens", ~value.eqNullSafe(lag(value).over(key_window)))
    if distinct:
        rows = rows.withColumn("later", start != lag(start).over(key_window)).filter(
            col("opens") | col("later")
        )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = rows.withColumns(
        {
            PLACE: F.row_number().over(key_window) - 1,
            "key_rows": count("*").over(unbounded_window),
        }
    ).filter("opens")
    return run_starts.select(
        key,
        "value.*",
        F.row_number().over(key_window).cast("long").alias("run_no"),
        (coalesce(lead(PLACE).over(key_window), "key_rows") - col(PLACE)).alias(
            "run_length"
        ),
        start.alias("run_start"),
        lead(start).over(key_window).alias("next_start"),
    )


def _runs_across_partitions(
    rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute runs for keys that may span multiple partitions."""
    partitioned = sliced(
        rows.select(key, *order, struct(*values).alias("value")), [key, *order]
    )
    partition_window = Window.partitionBy(key, SLICE).orderBy(PLACE)
    # Candidates start a run within their partition, but may continue one from the previous partition.
    candidates = checkpoint(
        partitioned.select(
            key,
            SLICE,
            PLACE,
            "value",
            struct(*order).alias("start"),
            lag("value").over(partition_window).alias("previous"),
            (F.max(PLACE).over(Window.partitionBy(key, SLICE)) + 1).alias("end_place"),
        ).filter(~col("value").eqNullSafe(col("previous")))
    )
    run_starts = (
        candidates.join(_partition_boundary_context(candidates, key), [key, SLICE])
        .filter(col("previous").isNotNull() | ~col("continues"))
        .withColumn("mark", struct((col(PLACE) + col("shift")).alias("row"), "start"))
    )
    next_marker = coalesce(lead("mark").over(partition_window), "later_mark")
    return run_starts.select(
        key,
        "value.*",
        (col("runs_before") + F.row_number().over(partition_window)).alias("run_no"),
        (coalesce(next_marker["row"], "key_rows") - col("mark.row")).alias(
            "run_length"
        ),
        col("start").alias("run_start"),
        next_marker["start"].alias("next_start"),
    )


def _partition_boundary_context(candidates: DataFrame, key: str) -> DataFrame:
    """Compute, per key and partition, the metadata needed to merge runs across partition boundaries.

    ``continues`` is true if the partition's first rows extend an earlier run. ``shift`` is the offset
    from a row's index in the partition to its index within the key. ``later_mark`` is the first run
    start in any later partition.
    """
    marker = struct(col(PLACE).alias("row"), "start")
    summaries = candidates.groupBy(key, SLICE).agg(
        count("*").alias("candidates"),
        (F.max("end_place") - F.min(PLACE)).alias("rows"),
        min_by("value", PLACE).alias("first_value"),
        max_by("value", PLACE).alias("last_value"),
        F.min(marker).alias("first_mark"),
        F.min(when(col("previous").isNotNull(), marker)).alias("second_mark"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = summaries.withColumns(
        {
            "continues": col("first_value").eqNullSafe(
                lag("last_value").over(key_window)
            ),
            "shift": F.sum("rows").over(key_window)
            - col("rows")
            - col("first_mark.row"),
        }
    )
    run_count = col("candidates") - col("continues").cast("long")
    first_run = when(col("continues"), col("second_mark")).otherwise(col("first_mark"))
    return with_offsets.select(
        key,
        SLICE,
        "continues",
        "shift",
        (F.sum(run_count).over(key_window) - run_count).alias("runs_before"),
        F.min(first_run.withField("row", first_run["row"] + col("shift")))
        .over(following_window)
        .alias("later_mark"),
        F.sum("rows").over(Window.partitionBy(key)).alias("key_rows"),
    )
