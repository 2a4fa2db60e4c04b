"""Determine which fetched pages to accept and parse their JSON into flat posting rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat,
    from_json,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from firstrung.functions.pay import whole_number
from firstrung.rules import MAX_PAGES
from firstrung.sources import schemas

HTTP_OK, HTTP_RATE_LIMITED = 200, 429

# Sort key that puts the postings of landed pages in arrival order.
PAGE_ARRIVAL_ORDER = ("batch_id", "page", "place")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def page_outcomes(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the ``outcome`` and ``posting_count`` of each distinct page.

    Each batch is evaluated in page order. A ``rate_limited`` page is skipped. An empty page marks
    the ``end``; any other non-200 status or unparseable body is an ``error``, and the pages read
    before it are ``discarded``. Pages after an ``end`` or ``error``, or outside the page limit, are
    ``unreached``. The rest are ``accepted``.
    """
    pages = _resolve_page_outcomes(
        _read_pages(responses, max_pages).drop("scraped_raw", "results")
    )
    posting_count = when(col("outcome") == "accepted", col("result_count")).otherwise(0)
    return pages.select(
        "batch_id", "page", "outcome", posting_count.alias("posting_count")
    )


def decode_pages(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Flatten accepted pages into one row per posting.

    Every other page yields one row with a null ``place``, so a single pass over the response
    bodies can feed both the master table and the run log.
    """
    pages = _resolve_page_outcomes(_read_pages(responses, max_pages))
    accepted_results = when(col("outcome") == "accepted", col("results"))
    return (
        pages.select("*", posexplode_outer(accepted_results).alias("place", "posting"))
        .withColumn("posting", from_json("posting", schemas.PORTAL_POSTING))
        .select(
            *PAGE_ARRIVAL_ORDER,
            *_flatten_fields(col("posting")),
            "scraped_raw",
            "outcome",
        )
    )


def accepted_postings(decoded_pages: DataFrame) -> DataFrame:
    """Filter the output of :func:`decode_pages` to posting rows."""
    return decoded_pages.filter(col("place").isNotNull()).drop("outcome")


def with_results(responses: DataFrame, should_parse: Column) -> DataFrame:
    """Add a ``results`` array, with one JSON string per posting, for pages matching ``should_parse``.

    The column is null unless the status is 200 and the body is exactly one JSON object with a
    ``results`` array. The schema is applied to each posting later, so a type mismatch in one
    posting cannot invalidate its page.
    """
    # from_json ignores anything after the first JSON value. To detect trailing content, wrap the body
    # in an array whose only other element must be a sentinel with a random, unguessable key.
    sentinel = f"m{uuid.uuid4().hex}"
    wrapped_body = concat(
        lit(f'{{"{sentinel}":['), col("body"), lit(f',{{"{sentinel}":true}}]}}')
    )
    schema = f"{sentinel} array<struct<results: array<string>, {sentinel}: boolean>>, damage string"
    parsed = when(
        should_parse & (col("status") == HTTP_OK),
        from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS),
    )
    elements = col("parsed")[sentinel]
    is_well_formed = (
        (size(elements) == 2)
        & get(elements, 1)[sentinel]
        & col("parsed.damage").isNull()
    )
    results = when(is_well_formed, get(elements, 0)["results"])
    return (
        responses.withColumn("parsed", parsed)
        .withColumn("results", results)
        .drop("parsed")
    )


def _read_pages(responses: DataFrame, max_pages: int) -> DataFrame:
    """Parse each page's results and assign an outcome independently of the rest of its batch."""
    within_limit = col("page").between(0, max_pages - 1)
    results = col("results")
    outcome = (
        when(~within_limit, "unreached")
        .when(col("status") == HTTP_RATE_LIMITED, "rate_limited")
        .when(results.isNull(), "error")
        .when(size(results) == 0, "end")
        .otherwise("accepted")
    )
    return with_results(responses, within_limit).select(
        "batch_id",
        "page",
        "scraped_raw",
        outcome.alias("outcome"),
        size(results).alias("result_count"),
        results,
    )


def _resolve_page_outcomes(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and update outcomes based on where each batch stopped, in one shuffle.

    Each page outside the limit gets its own group and duplicates are removed before the shuffle,
    so group size never exceeds the page limit.
    """
    page_struct = struct(*(name for name in pages.columns if name != "batch_id"))
    out_of_range_key = when(col("outcome") == "unreached", col("page"))
    batches = pages.groupBy("batch_id", out_of_range_key).agg(
        collect_set(page_struct).alias("pages")
    )

    def to_stop_marker(page: Column) -> Column:
        marker = struct(
            page["page"].alias("page"), (page["outcome"] == "error").alias("failed")
        )
        return when(page["outcome"].isin("error", "end"), marker)

    outcome = (
        when(col("page") > col("stop.page"), "unreached")
        .when(col("stop.failed") & (col("outcome") == "accepted"), "discarded")
        .otherwise(col("outcome"))
    )
    return (
        batches.withColumn("stop", array_min(transform("pages", to_stop_marker)))
        .select("batch_id", "stop", inline("pages"))
        .withColumn("outcome", outcome)
        .drop("stop")
    )


def _flatten_fields(posting: Column) -> list[Column]:
    fields = {
        "uuid": posting["uuid"],
        "position": get(posting["positionLevels"], 0)["position"],
        "title": posting["title"],
        "salary_minimum": whole_number(posting["salary"]["minimum"]),
        "salary_maximum": whole_number(posting["salary"]["maximum"]),
        "salary_type": posting["salary"]["type"]["salaryType"],
        "employment_types": posting["employmentTypes"]["employmentType"],
        "category": get(posting["categories"], 0)["category"],
        "updated_at": posting["metadata"]["updatedAt"],
        "posted_raw": posting["metadata"]["newPostingDate"],
        "skills": posting["skills"]["skill"],
    }
    return [value.alias(name) for name, value in fields.items()]
