"""Count the paths and types that occur in JSON with an unknown schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from firstrung.operators.lineage import checkpoint
from firstrung.session import configured

# Nesting levels expanded per pass. Only records that are nested deeper go on to the next pass.
_LEVELS_PER_PASS = 4

# Without this, Spark treats an object with duplicate keys as invalid JSON. With it, the last value is kept.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": True}


def json_path_counts(
    documents: DataFrame, group: str, document: str, array_member: str
) -> DataFrame:
    """Return ``value_count`` and ``record_count`` per ``group``, ``field_path`` and ``json_type``.

    The records are the objects in each document's top-level array ``array_member``; documents
    without one are skipped. Paths join object keys with "." and mark array elements with "[]".

    Each record stays in one row, with the visited paths in ``seen`` and the unexpanded values in
    ``waiting``. Passes repeat until every value is expanded, so there is no depth limit and no data
    leaves the JVM.
    """
    with configured(documents.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        record_array = try_variant_get(
            try_parse_json(document), f"$.{array_member}", "array<variant>"
        )
        records = documents.select(group, explode(record_array).alias("record"))
        root_entries = _object_entries(col("record"), lit(""))
        empty_paths = array().cast(
            "array<struct<field_path: string, json_type: string>>"
        )
        pending = records.select(
            group,
            empty_paths.alias("seen"),
            coalesce(root_entries, array()).alias("waiting"),
        )
        passes = [_expand_next_levels(pending, group)]
    while not (pending := passes[-1].filter(size("waiting") > 0)).isEmpty():
        passes.append(_expand_next_levels(pending, group))
    completed = reduce(DataFrame.union, passes).filter(size("waiting") == 0)
    path_lists = completed.select(
        group, posexplode(array("seen", array_distinct("seen"))).alias("once", "paths")
    )
    return (
        path_lists.select(group, "once", inline("paths"))
        .groupBy(group, "field_path", "json_type")
        .agg(
            count_if(col("once") == 0).alias("value_count"),
            count_if(col("once") == 1).alias("record_count"),
        )
    )


def _expand_next_levels(records: DataFrame, group: str) -> DataFrame:
    for _ in range(_LEVELS_PER_PASS):
        # Wrap the transform in explode so that the two references below do not evaluate it twice.
        expanded = records.select(
            group,
            "seen",
            explode(array(transform("waiting", _expand_entry))).alias("opened"),
        )
        seen = concat("seen", transform("opened", lambda entry: entry["seen"]))
        pending = flatten(transform("opened", lambda entry: entry["inside"]))
        records = expanded.select(group, seen.alias("seen"), pending.alias("waiting"))
    return checkpoint(records)


def _expand_entry(entry: Column) -> Column:
    """Return a value's path, JSON type and direct children."""
    path, value = entry["path"], entry["value"]
    members = _object_entries(value, concat(path, lit(".")))
    elements = transform(
        value.try_cast("array<variant>"),
        lambda item: _make_entry(concat(path, lit("[]")), item),
    )
    type_names = create_map(
        *map(lit, ("VOID", "null", "STRING", "string", "BOOLEAN", "boolean"))
    )
    scalar_type = coalesce(
        try_element_at(type_names, schema_of_variant(value)), lit("number")
    )

    def make_result(json_type: Column, children: Column) -> Column:
        typed_path = struct(path.alias("field_path"), json_type.alias("json_type"))
        return struct(typed_path.alias("seen"), children.alias("inside"))

    return (
        when(
            value.try_cast("map<string, variant>").isNotNull(),
            make_result(lit("object"), members),
        )
        .when(
            value.try_cast("array<variant>").isNotNull(),
            make_result(lit("array"), elements),
        )
        .otherwise(make_result(scalar_type, array()))
    )


def _object_entries(value: Column, prefix: Column) -> Column:
    entries = map_entries(value.try_cast("map<string, variant>"))
    return transform(
        entries,
        lambda member: _make_entry(concat(prefix, member["key"]), member["value"]),
    )


def _make_entry(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))
