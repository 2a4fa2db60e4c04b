"""Write streams to saved tables, one micro-batch at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max
from pyspark.sql.streaming import StreamingQuery

from firstrung.operators.joins import lookup_join
from firstrung.sources import files
from firstrung.sources.saved import SavedTable


@dataclass(frozen=True)
class LiveTable:
    """A saved ``table`` and the stream that updates it.

    ``apply`` receives each micro-batch of ``changes`` and its 1-based batch number. On restart,
    Spark replays the last micro-batch with the same number, so using it as the version number
    gives exactly-once writes. ``prepare`` is an optional stateless transformation for steps that
    must process each micro-batch in isolation.
    """

    table: SavedTable
    changes: DataFrame
    apply: Callable[[DataFrame, int], object]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", f"{self.table.folder}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the table contents."""
        self.start().awaitTermination()
        if not self.table.exists():
            return self.table.spark.createDataFrame([], self.table.schema)
        return self.table.read()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch as Parquet and pass it to ``apply``.

        Staging ensures that streaming state is updated only once, however often ``apply`` reads the
        rows. It also gives the planner size statistics and moves the read outside the streaming
        session, where Spark disables adaptive query execution.
        """
        spark = self.table.spark
        batch_df = self.prepare(batch_df) if self.prepare else batch_df
        with files.temporary_folder(spark, "delivery") as folder:
            batch_df.write.parquet(f"{folder}/rows")
            self.apply(
                spark.read.schema(batch_df.schema).parquet(f"{folder}/rows"),
                batch_id + 1,
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` alone would shuffle all copies of a row to one task, so each Arrow
    batch is first deduplicated locally to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


def add_counts(
    totals_table: SavedTable,
    deltas_df: DataFrame,
    keys: Sequence[str],
    batch_number: int,
) -> DataFrame:
    """Add a micro-batch's counts to the running totals exactly once and return the new totals.

    All columns other than ``keys`` are counts. Keys whose counts have all fallen to 0 are dropped.
    The table is fully overwritten, which suits small tables such as per-day totals.
    """
    combined_df = (
        deltas_df.unionByName(totals_table.read())
        if totals_table.exists()
        else deltas_df
    )
    return totals_table.write(_sum_counts(combined_df, keys), batch_number).read()


def upsert_counts(
    totals_table: SavedTable,
    deltas_df: DataFrame,
    keys: Sequence[str],
    affected_keys_df: DataFrame,
    batch_number: int,
) -> DataFrame:
    """Add counts as in :func:`add_counts`, but upsert and return only the rows for ``affected_keys_df``."""

    def read_affected_rows() -> DataFrame:
        return lookup_join(
            totals_table.read(), affected_keys_df, totals_table.key, "left_semi"
        )

    combined_df = (
        deltas_df.unionByName(read_affected_rows())
        if totals_table.exists()
        else deltas_df
    )
    totals_table.replace(
        _sum_counts(combined_df, keys), withdraw=affected_keys_df, number=batch_number
    )
    return read_affected_rows()


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_cols = [name for name in df.columns if name not in keys]
    totals_df = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))
    return totals_df.filter(array_max(array(*count_cols)) > 0)
