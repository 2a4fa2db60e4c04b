"""Audit which records cleaning drops and how incoming updates change the clean table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode_outer,
    lit,
    struct,
    when,
)

from firstrung.functions.titles import is_role, mentions_senior, split_title
from firstrung.plans.cleaning import postings
from firstrung.rules import DEFAULT_RULES, CleaningRules
from firstrung.sources import schemas

# A dropped posting is attributed to the first of these rules that it fails.
DROP_REASONS = ("level", "no_role", "bad_date", "pay_period", "pay_floor", "incomplete")


def count_drop_reasons(
    master: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per category, the postings dropped by each cleaning rule and those that are ``kept``."""
    checks = {
        **postings.validation_checks(rules),
        "no_role": exists(split_title(col("title_clean")), is_role),
    }
    reason = coalesce(
        *(when(~checks[name].eqNullSafe(True), name) for name in DROP_REASONS),
        lit("kept"),
    )
    counts = (
        postings.with_dates(postings.with_clean_title(master, rules))
        .groupBy("category", reason.alias("reason"))
        .agg(count("*").alias("posting_count"))
    )
    category_total = F.sum("posting_count").over(Window.partitionBy("category"))
    return counts.withColumn("category_share", col("posting_count") / category_total)


def count_rejected_pieces(
    master: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count junior postings per title segment that is not a valid role, with the rejection reason.

    ``lost_count`` counts the postings that contain the segment and have no valid role at all.
    """
    titles = postings.with_clean_title(master.filter(postings.is_junior(rules)), rules)
    segment = col("piece")
    return (
        titles.select(
            "uuid", array_distinct(split_title(col("title_clean"))).alias("pieces")
        )
        .withColumn("lost", ~exists("pieces", is_role))
        # An inner explode would make Spark add a size filter that normalises each title again.
        .select("uuid", "lost", explode_outer("pieces").alias("piece"))
        .filter((segment != "") & ~is_role(segment))
        .groupBy(
            segment,
            when(mentions_senior(segment), "senior")
            .otherwise("characters")
            .alias("reason"),
        )
        .agg(
            count("*").alias("posting_count"),
            count_if("lost").alias("lost_count"),
            F.min("uuid").alias("example_uuid"),
        )
    )


def changes(
    master: DataFrame, updates: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Diff the clean table before and after upserting ``updates``, which has one row per uuid.

    Postings are cleaned independently, so only the updated ones are cleaned and compared.
    ``seen_again`` marks a row in which only ``last_seen_date`` changed.
    """
    join_keys = ["uuid", "role"]
    content = struct(
        *(
            name
            for name in schemas.CLEAN.names
            if name not in (*join_keys, "last_seen_date")
        )
    )

    def prepare_for_diff(df: DataFrame, alias: str) -> DataFrame:
        row = struct(content.alias("content"), "last_seen_date")
        return (
            postings.clean_postings(df, rules)
            .select(*join_keys, row.alias(alias))
            .dropDuplicates(join_keys)
        )

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.content") == col("new.content"), "seen_again")
        .otherwise("edited")
    )
    return (
        prepare_for_diff(master.join(updates, "uuid", "left_semi"), "old")
        .join(prepare_for_diff(updates, "new"), join_keys, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *join_keys,
            change_type.alias("change_type"),
            col("old.content.salary_midpoint").alias("old_midpoint"),
            col("new.content.salary_midpoint").alias("new_midpoint"),
        )
    )
