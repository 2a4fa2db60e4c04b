"""Transform master rows into junior, monthly-paid postings with one row per role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, posexplode

from firstrung.functions.dates import parse_date, leading_date, stamp_date
from firstrung.functions.pay import salary_midpoint
from firstrung.functions.titles import is_role, normalized_title, split_title
from firstrung.operators.ordering import with_row_number
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.sources import schemas


def is_junior(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether ``position`` exactly matches a junior level. Evaluates to null if it is null."""
    return col("position").isin(*rules.junior_levels)


def has_dates() -> Column:
    """Check whether :func:`with_dates` parsed both dates."""
    return col("posted_date").isNotNull() & col("last_seen_date").isNotNull()


def is_complete() -> Column:
    """Check whether all master columns are non-null."""
    all_non_null = lit(True)
    for name in schemas.MASTER.names:
        all_non_null &= col(name).isNotNull()
    return all_non_null


def validation_checks(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the conditions a posting must meet, keyed by drop reason. Excludes the role check."""
    return {
        "level": is_junior(rules),
        "bad_date": has_dates(),
        "pay_period": col("salary_type") == rules.pay_period,
        "pay_floor": col("salary_maximum") >= rules.pay_floor,
        "incomplete": is_complete(),
    }


def with_clean_title(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the normalised title as ``title_clean``."""
    return postings.withColumn(
        "title_clean", normalized_title(col("title"), rules.slogans)
    )


def posted_date(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Parse ``posted_raw`` as an ISO date or with one of the configured formats; null if none matches."""
    raw_date = col("posted_raw")
    return coalesce(
        leading_date(raw_date),
        *(parse_date(raw_date, fmt) for fmt in rules.date_formats)
    )


def with_dates(postings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``posted_date`` and ``last_seen_date``, each null if its raw value is not a valid date."""
    return postings.withColumns(
        {
            "posted_date": posted_date(rules),
            "last_seen_date": stamp_date(col("scraped_raw")),
        }
    )


def with_roles(postings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Explode each title into one row per role, adding ``title_clean``, ``piece_no`` and ``role``.

    Segments are filtered after the explode. A filter on the title itself would be pushed below
    the projection and make Spark normalise every title a second time.
    """
    segments = posexplode(split_title(col("title_clean"))).alias("piece_no", "role")
    return (
        with_clean_title(postings, rules)
        .select("*", segments)
        .filter(is_role(col("role")))
        .withColumn("piece_no", col("piece_no") + 1)
    )


def clean_postings(
    master: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the clean table from postings that pass validation, with one row per role occurrence.

    Postings are processed independently, so this needs no shuffle and supports streaming DataFrames.
    """
    valid_postings = with_dates(master, rules)
    for check in validation_checks(rules).values():
        valid_postings = valid_postings.filter(check)
    with_midpoint = valid_postings.withColumn("salary_midpoint", salary_midpoint())
    return with_roles(with_midpoint, rules).select(*schemas.CLEAN.names)


def rank_by_pay(master: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Assign each junior posting a ``pay_rank`` by descending salary midpoint, breaking ties by uuid."""
    junior_postings = master.filter(is_junior(rules)).select(
        "uuid", "position", "salary_type", salary_midpoint().alias("salary_midpoint")
    )
    return with_row_number(
        junior_postings, [desc("salary_midpoint"), "uuid"], "pay_rank"
    )
