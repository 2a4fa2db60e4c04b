"""Parse batch CSV files, loaded as one string per file, into numbered and typed records.

Spark's CSV reader exposes neither record numbers nor unterminated quotes, and replaying an archive
needs both. Each file is parsed independently, so corruption is isolated to that file and headers
may differ between files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    transform,
    when,
)

from firstrung.sources.csv_files import MASTER_CSV, STRICT_OPTIONS, CsvOptions

# Possessive quantifiers keep matching linear in time and constant in stack space for any field length.
_OPENED_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPENED_QUOTE}"?)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def read_batch_folder(
    spark: SparkSession, path: str, pattern: str = "batch_*.csv"
) -> DataFrame:
    """Read the files in ``path`` that match ``pattern`` as rows of ``file_name`` and ``content``."""
    raw_files = spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
    return raw_files.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("content")
    )


def header_names() -> Column:
    """Extract the column names from a file's ``content``, or null if it has no header."""
    return transform(_fields(regexp_substr("content", lit(_RECORD))), _unquote)


def split_records(
    batch_files: DataFrame, options: CsvOptions = STRICT_OPTIONS
) -> DataFrame:
    """Split files into one row per data record: ``file_name``, ``record_no``, raw ``fields``, ``intact``.

    A record is intact if it has the expected field count and no unterminated quote. An unterminated
    quote consumes the rest of the file, so it can only occur in a record's last field. With
    ``options.by_name``, each record includes its file's ``header``, which sets the expected count.
    """
    files = batch_files.select("file_name", "content")
    expected_field_count = lit(len(MASTER_CSV.header))
    if options.by_name:
        files = files.withColumn("header", header_names())
        expected_field_count = size("header")
    records = regexp_extract_all("content", lit(_RECORD), 0)
    has_unterminated_quote = element_at("fields", -1).rlike(rf"\A{_OPENED_QUOTE}\z")
    return (
        files.select("*", posexplode(records).alias("record_no", "record"))
        .filter(col("record_no") > 0)
        # The explode blocks predicate pushdown, so downstream filters do not re-evaluate the split.
        .withColumn("fields", explode(array(_fields(col("record")))))
        .withColumn(
            "intact", (size("fields") == expected_field_count) & ~has_unterminated_quote
        )
        .drop("content", "record")
    )


def record_text() -> Column:
    """Reconstruct the raw CSV text of a record from :func:`split_records`."""
    return array_join("fields", ",").alias("record")


def damaged_records(records: DataFrame) -> DataFrame:
    """Return the malformed records from :func:`split_records`, with their raw text in ``record``."""
    return records.filter(~col("intact")).select(
        "file_name", "record_no", record_text()
    )


def typed_records(
    records: DataFrame, options: CsvOptions = STRICT_OPTIONS
) -> DataFrame:
    """Cast intact records from :func:`split_records` to the master schema, leaving lists as strings."""
    return records.filter("intact").select(
        "file_name", "record_no", *master_columns(options)
    )


def master_columns(options: CsvOptions = STRICT_OPTIONS) -> list[Column]:
    """Map a record's fields to the master column names and types, leaving lists as strings."""
    fields = (
        get_field_by_name(name) if options.by_name else get("fields", index)
        for index, name in enumerate(MASTER_CSV.header)
    )
    return MASTER_CSV.typed([field_value(field, options) for field in fields])


def get_field_by_name(name: str) -> Column:
    """Return the raw field of the first column called ``name``, or null if the file has no such column."""
    return get("fields", array_position("header", name) - 1)


def field_value(field: Column, options: CsvOptions = STRICT_OPTIONS) -> Column:
    """Unquote a raw field, returning null if its value is empty or a null token."""
    null_values = [
        variant
        for token in ("", *options.null_tokens)
        for variant in (token, f'"{token}"')
    ]
    return when(~field.isin(null_values), _unquote(field))


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
