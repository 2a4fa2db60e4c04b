"""CSV I/O in the format existing consumers expect: a header row, and lists as bracketed strings."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructField, StructType

from firstrung.functions.lists import from_list_text, to_list_text
from firstrung.functions.pay import whole_number
from firstrung.sources import schemas

# Escape quotes by doubling, use LF line endings and preserve whitespace. Spark's defaults differ on each.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null tokens written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class CsvOptions:
    """Options that control how strictly CSV files are parsed.

    With ``by_name``, columns are matched by exact header name, in any order. Missing columns are null
    and extra columns are ignored. Fields that equal one of the ``null_tokens`` are read as null.
    """

    by_name: bool = False
    null_tokens: tuple[str, ...] = ()


STRICT_OPTIONS = CsvOptions()


@dataclass(frozen=True)
class CsvLayout:
    """The CSV schema and header mapping for a dataset.

    ``headers`` maps column names to CSV headers where they differ. With ``keeps_empty_text``,
    empty strings are written quoted to distinguish them from null.
    """

    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)
    keeps_empty_text: bool = False

    @property
    def header(self) -> list[str]:
        """The CSV header names, in schema order."""
        return [self.headers.get(name, name) for name in self.schema.names]

    @property
    def list_columns(self) -> list[str]:
        """The names of the array columns that are serialised as bracketed strings."""
        return [
            column.name
            for column in self.schema
            if column.dataType == schemas.TEXT_LIST
        ]

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory of CSV files, each with a header row."""
        serialised = df.withColumns(
            {name: to_list_text(name) for name in self.list_columns}
        )
        writer = serialised.select(*self.schema.names).toDF(*self.header).write
        writer.csv(path, emptyValue='""' if self.keeps_empty_text else "", **_DIALECT)

    def read(
        self, spark: SparkSession, path: str, options: CsvOptions = STRICT_OPTIONS
    ) -> DataFrame:
        """Read a file, or a directory of files with the same header, leaving lists as strings.

        Unless ``options.by_name`` is set, a header that does not match this layout is an error.
        """
        string_schema = (
            None
            if options.by_name
            else schemas.record(**dict.fromkeys(self.header, schemas.TEXT))
        )
        # Spark also reads quoted empty strings as null unless nullValue is set to something else.
        null_value = uuid.uuid4().hex if self.keeps_empty_text else ""
        # This option defaults to the NUL character, which the reader would then drop from quoted values.
        reader = spark.read.option("charToEscapeQuoteEscaping", '"')
        records = reader.csv(
            path,
            string_schema,
            multiLine=True,
            enforceSchema=False,
            nullValue=null_value,
            **_DIALECT
        )
        fields = [
            records[name] if name in records.columns else lit(None).cast("string")
            for name in self.header
        ]
        if options.null_tokens:
            fields = [
                when(~raw_value.isin(*options.null_tokens), raw_value)
                for raw_value in fields
            ]
        return records.select(*self.typed(fields))

    def typed(self, fields: list[Column]) -> list[Column]:
        """Cast and alias string fields to match the schema. Unparseable values become null."""
        target_schema = schemas.with_lists_as_text(self.schema)
        return [
            _cast_column(raw_value, target_field)
            for raw_value, target_field in zip(fields, target_schema, strict=True)
        ]

    def with_lists(self, records: DataFrame) -> DataFrame:
        """Parse the bracketed strings in ``records`` into arrays. Malformed values become null."""
        return records.withColumns(
            {name: from_list_text(name) for name in self.list_columns}
        )


def _cast_column(raw_value: Column, target_field: StructField) -> Column:
    value = (
        whole_number(raw_value)
        if target_field.dataType in (schemas.INT, schemas.LONG)
        else raw_value
    )
    return value.try_cast(target_field.dataType).alias(target_field.name)


# Headers that existing consumers expect in the master and batch files.
MASTER_CSV = CsvLayout(
    schemas.MASTER,
    {
        "salary_minimum": "salary minimum",
        "salary_maximum": "salary maximum",
        "salary_type": "type",
        "employment_types": "employmentType",
        "category": "categories",
        "updated_at": "updatedAt",
        "posted_raw": "newPostingDate",
        "scraped_raw": "scrape_date",
    },
)

# Headers that existing consumers expect in the clean file.
CLEAN_CSV = CsvLayout(
    schemas.CLEAN,
    {
        "salary_type": "type",
        "employment_types": "employmentType",
        "category": "categories",
        "updated_at": "updatedAt",
        "posted_date": "newPostingDate",
        "last_seen_date": "scrape_date",
    },
)

TIMEFRAME_REPORT_CSV = CsvLayout(schemas.TIMEFRAME_REPORT, keeps_empty_text=True)
MONTHLY_REPORT_CSV = CsvLayout(schemas.MONTHLY_REPORT, keeps_empty_text=True)
