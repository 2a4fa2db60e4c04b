"""Load CSV files with no declared layout by inferring each column's type from all its values.

Each value produces a bitmask of the types it matches. Bitwise AND is commutative and associative,
so a single pass gives both the per-file and the archive-wide type of a column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    length,
    posexplode,
    when,
)

from firstrung.functions.dates import leading_date
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import stage
from firstrung.sources.batch_files import (
    get_field_by_name,
    field_value,
    header_names,
    split_records,
)
from firstrung.sources.csv_files import MISSING_TOKENS, CsvOptions

# Candidate types in order of precedence, each with the predicate that a value must satisfy.
TYPE_TESTS = {
    "boolean": lambda text: text.rlike(r"\A(?i:true|false)\z"),
    "bigint": lambda text: text.rlike(r"\A[+-]?\d++\z")
    & text.try_cast("bigint").isNotNull(),
    "double": lambda text: text.rlike(
        r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    ),
    "date": lambda text: (length(text) == 10) & leading_date(text).isNotNull(),
    "string": lambda text: text.isNotNull(),
}

# More distinct column names than this indicates that the files have no header row.
MAX_COLUMNS = 2000


def infer_column_types(
    files_df: DataFrame, null_tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Return the name, value count, missing count and inferred types of each column in each file.

    ``archive_type`` is inferred across all files with that column name. A type is null if the
    column has no non-null values.
    """
    options = CsvOptions(by_name=True, null_tokens=null_tokens)
    fields_df = (
        split_records(files_df, options)
        .filter("intact")
        .select("file_name", posexplode("fields"))
    )
    values_df = fields_df.select(
        "file_name", "pos", field_value(col("col"), options).alias("value")
    )
    type_mask = sum(
        test(col("value")).cast("int") * (1 << bit)
        for bit, test in enumerate(TYPE_TESTS.values())
    )
    stats_df = values_df.groupBy("file_name", "pos").agg(
        count("value").alias("value_count"),
        count_if(col("value").isNull()).alias("missing_count"),
        bit_and(type_mask).alias("fits"),
    )
    names_df = files_df.select(
        "file_name", posexplode(header_names()).alias("pos", "column_name")
    )
    columns_df = stage(
        names_df.join(stats_df, ["file_name", "pos"], "left").fillna(
            0, ["value_count", "missing_count"]
        )
    )
    archive_masks_df = columns_df.groupBy("column_name").agg(
        bit_and("fits").alias("all_fit")
    )
    return lookup_join(columns_df, archive_masks_df, ["column_name"]).select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        "column_name",
        "value_count",
        "missing_count",
        _first_matching_type(col("fits")).alias("inferred_type"),
        _first_matching_type(col("all_fit")).alias("archive_type"),
    )


def typed_table(
    files_df: DataFrame,
    types_df: DataFrame,
    null_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Return all well-formed records, aligned by column name and cast per :func:`infer_column_types`.

    ``file_name`` and ``record_no`` come first. Empty or duplicate column names get underscores
    appended. Names are compared case-insensitively, as they are in Spark.
    """
    positions_df = types_df.groupBy("column_name", "archive_type").agg(
        F.min("column_no").alias("place")
    )
    columns = positions_df.orderBy("place", "column_name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns; do they all start with a header?"
        )
    options = CsvOptions(by_name=True, null_tokens=null_tokens)
    used_names = {"", "file_name", "record_no"}
    typed_cols = []
    for header, data_type, _ in columns:
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        typed_cols.append(
            field_value(get_field_by_name(header), options)
            .cast(data_type or "string")
            .alias(name)
        )
    return (
        split_records(files_df, options)
        .filter("intact")
        .select("file_name", "record_no", *typed_cols)
    )


def _first_matching_type(type_mask: Column) -> Column:
    return coalesce(
        *(
            when(type_mask.bitwiseAND(1 << bit) != 0, name)
            for bit, name in enumerate(TYPE_TESTS)
        )
    )
