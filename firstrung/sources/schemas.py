"""Schemas for all datasets that the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TEXT_LIST = ArrayType(TEXT)


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from ``base_fields`` followed by nullable ``fields``, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def with_lists_as_text(schema: StructType) -> StructType:
    """Return the CSV form of a schema, with each string array replaced by a single string field."""
    return record(
        **{
            field.name: TEXT if field.dataType == TEXT_LIST else field.dataType
            for field in schema
        }
    )


# One raw page response from the portal, as landed by the fetcher.
RESPONSE = record(batch_id=LONG, scraped_raw=TEXT, page=INT, status=INT, body=TEXT)

# The fields that the jobs use from each element of a page's "results" array.
PORTAL_POSTING = record(
    uuid=TEXT,
    title=TEXT,
    positionLevels=ArrayType(record(position=TEXT)),
    salary=record(minimum=TEXT, maximum=TEXT, type=record(salaryType=TEXT)),
    employmentTypes=ArrayType(record(employmentType=TEXT)),
    categories=ArrayType(record(category=TEXT)),
    skills=ArrayType(record(skill=TEXT)),
    metadata=record(updatedAt=TEXT, newPostingDate=TEXT),
)

MASTER = record(
    uuid=TEXT,
    position=TEXT,
    title=TEXT,
    salary_minimum=LONG,
    salary_maximum=LONG,
    salary_type=TEXT,
    employment_types=TEXT_LIST,
    category=TEXT,
    updated_at=TEXT,
    posted_raw=TEXT,
    skills=TEXT_LIST,
    scraped_raw=TEXT,
)

OBSERVATION = record(*MASTER, batch_id=LONG, seq=LONG)

BATCH_FILE = record(file_name=TEXT, content=TEXT)

CLEAN = record(
    uuid=TEXT,
    position=TEXT,
    title=TEXT,
    salary_minimum=LONG,
    salary_maximum=LONG,
    salary_type=TEXT,
    employment_types=TEXT_LIST,
    category=TEXT,
    updated_at=TEXT,
    posted_date=DATE,
    skills=TEXT_LIST,
    last_seen_date=DATE,
    title_clean=TEXT,
    salary_midpoint=LONG,
    role=TEXT,
)

ROLE_POSTING = record(
    uuid=TEXT,
    role=TEXT,
    position=TEXT,
    category=TEXT,
    employment_types=TEXT_LIST,
    skills=TEXT_LIST,
    salary_midpoint=LONG,
    posted_date=DATE,
    last_seen_date=DATE,
)

REVIEW = record(
    review_id=LONG, uuid=TEXT, reviewed_at=TimestampType(), is_scam=BooleanType()
)

_REPORT_FIGURES = record(
    role=TEXT, avg_salary=INT, median_salary=INT, top_5_skills=TEXT, job_count=LONG
)
TIMEFRAME_REPORT = record(*_REPORT_FIGURES, timeframe=TEXT)
MONTHLY_REPORT = record(*_REPORT_FIGURES, active_month=TEXT)
