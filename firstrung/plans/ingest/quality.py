"""Data quality metrics for the feed: JSON fields, missing values, frequent titles and posting counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from firstrung.functions.dates import stamp_date, extract_timestamp_month
from firstrung.operators.json_paths import json_path_counts
from firstrung.operators.lineage import stage
from firstrung.plans.ingest.master import ARRIVAL_ORDER
from firstrung.plans.ingest.pages import HTTP_OK, with_results
from firstrung.sources import schemas

# 2**14 registers give a HyperLogLog sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_BITS = 14

# Minimum share of all observations for a title to be flagged as frequent.
FREQUENT_TITLE_SHARE = 0.001


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Count occurrences of each JSON path and type within postings, per month.

    All parseable pages are included, even those from failed batches, because schema drift is a
    likely cause of failure.
    """
    pages = with_results(
        responses.filter(col("status") == HTTP_OK).dropDuplicates(["batch_id", "page"]),
        lit(True),
    )
    valid_body = when(col("results").isNotNull(), col("body")).alias("body")
    documents = pages.select(
        extract_timestamp_month(col("scraped_raw")).alias("scrape_month"), valid_body
    )
    counts = json_path_counts(
        documents, group="scrape_month", document="body", array_member="results"
    )
    return counts.withColumnRenamed("record_count", "posting_count")


def profile_columns(observations: DataFrame) -> DataFrame:
    """Compute row, null, empty and exact distinct counts and max length per month and posting field.

    Duplicate rows do not affect distinct counts, so full rows are not shuffled to deduplicate them.
    Only null and empty values are counted per row, and they are deduplicated on the ``sighting`` key.
    """
    fields = [field for field in schemas.MASTER if field.name != "scraped_raw"]
    month = extract_timestamp_month(col("scraped_raw")).alias("scrape_month")
    # Append an always-null field whose null count gives the row count.
    values = array(
        *(
            _profiled_value(field, field_index)
            for field_index, field in enumerate(fields)
        ),
        lit(None)
    )
    # The arrival key identifies an observation. The hash separates different rows that wrongly share a key.
    observation_key = struct(*ARRIVAL_ORDER, xxhash64("values"))
    is_null = col("value").isNull()
    is_empty = col("length") == 0
    field_values = (
        observations.select(month, *ARRIVAL_ORDER, values.alias("values"))
        .withColumn("sighting", observation_key)
        .select("scrape_month", "sighting", inline("values"))
        .withColumn("sighting", when(is_null | is_empty, col("sighting")))
        .distinct()
    )
    counts = field_values.groupBy("scrape_month", "field_no").agg(
        count_if(is_null).alias("null_count"),
        count_if(is_empty).alias("empty_count"),
        count_if(col("sighting").isNull()).alias("filled_values"),
        F.max("length").alias("max_length"),
    )
    return counts.select(
        "scrape_month",
        get(lit([field.name for field in fields]), "field_no").alias("column_name"),
        F.max("null_count").over(Window.partitionBy("scrape_month")).alias("row_count"),
        "null_count",
        "empty_count",
        (col("filled_values") + least("empty_count", lit(1))).alias("distinct_count"),
        "max_length",
    ).filter(col("column_name").isNotNull())


def _profiled_value(field: StructField, field_index: int) -> Column:
    """Build a struct of a field's index, its value losslessly serialized as a string, and its length."""
    column = col(field.name)
    if field.dataType == schemas.TEXT_LIST:
        value = to_json(column)
        length = array_size(column)
    elif field.dataType == schemas.TEXT:
        value, length = column, F.length(column)
    else:
        value = column.cast("string")
        length = lit(None).cast("int")
    return struct(
        lit(field_index).alias("field_no"), value.alias("value"), length.alias("length")
    )


def find_frequent_titles(
    observations: DataFrame, min_share: float = FREQUENT_TITLE_SHARE
) -> DataFrame:
    """Return exact counts for raw titles that make up at least ``min_share`` of titled observations.

    Map-side aggregation means a heavily skewed title is shuffled only once per task.
    """
    titled_observations = observations.filter(col("title").isNotNull())
    counts = stage(
        titled_observations.groupBy("title").agg(count("*").alias("sighting_count"))
    )
    total = counts.select(F.sum("sighting_count")).scalar()
    return counts.filter(col("sighting_count") / total >= min_share)


def posting_sketch() -> Column:
    """Aggregate uuids into a HyperLogLog sketch, hashing first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("uuid"), SKETCH_BITS)


def daily_sketches(observations: DataFrame) -> DataFrame:
    """Build one bounded-size sketch of the observed postings per day and category."""
    return (
        observations.select(
            stamp_date(col("scraped_raw")).alias("scrape_day"), "category", "uuid"
        )
        .dropna()
        .groupBy("scrape_day", "category")
        .agg(posting_sketch().alias("postings"))
    )


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings per month, year and ``all``; a null category means all categories."""
    day = col("scrape_day").cast("string")
    periods = array(substring(day, 1, 7), substring(day, 1, 4), lit("all"))
    return (
        sketches.select(explode(periods).alias("period_name"), "category", "postings")
        .groupingSets(
            [["period_name", "category"], ["period_name"]], "period_name", "category"
        )
        .agg(hll_sketch_estimate(hll_union_agg("postings")).alias("posting_count"))
    )
