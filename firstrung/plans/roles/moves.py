"""Skill-based role similarity and career paths to higher-paid roles."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from firstrung.operators.cosine import nearest_by_cosine
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, passing_stages, stage
from firstrung.operators.ordering import with_row_number
from firstrung.operators.quantiles import WEIGHT, histogram, quantiles
from firstrung.plans.reports.statistics import PAY_COLUMN
from firstrung.plans.skills.per_role import skill_frequencies, top_skill_lists
from firstrung.rules import MIN_POSTINGS, TOP_SKILLS

# Minimum number of top skills two roles must share to allow a move between them.
MIN_SHARED_SKILLS = 3

# Targets are encoded as salary rank * _RANK_STEP + move count, so min() selects the best one.
_RANK_STEP = 1 << 31


def nearest_roles(
    df: DataFrame, top_n: int = 5, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return the ``top_n`` nearest roles by skill-frequency cosine similarity for each role with enough postings."""
    posting_counts = df.groupBy("role").agg(count_distinct("uuid").alias("postings"))
    eligible_roles = stage(posting_counts.filter(col("postings") >= min_postings))
    profiles = lookup_join(skill_frequencies(df), eligible_roles, ["role"], "left_semi")
    return nearest_by_cosine(profiles, top_n).toDF(
        "role", "similarity_rank", "similar_role", "similarity"
    )


def find_best_reachable_roles(
    df: DataFrame,
    min_shared_skills: int = MIN_SHARED_SKILLS,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Find the highest-paid role reachable from each role and the minimum number of moves to it.

    A move goes to a role with a higher median salary and at least ``min_shared_skills`` top skills
    in common. Edges are never materialized, since common skills would connect most role pairs.
    Instead, each skill subset of that size is a join key (``bridge``), and each role takes the best
    target (``goal``) of the higher-paid roles it shares a key with, iterating until convergence.
    """
    salary_histogram = histogram(
        df.select("uuid", "role", PAY_COLUMN).distinct(), ["role"], PAY_COLUMN
    )
    medians = quantiles(
        salary_histogram,
        ["role"],
        PAY_COLUMN,
        {"median_salary": 0.5},
        F.sum(WEIGHT).alias("postings"),
    )
    eligible_roles = medians.filter(col("postings") >= min_postings)
    profiles = eligible_roles.join(
        top_skill_lists(skill_frequencies(df)), "role", "left"
    ).select(
        "role",
        "median_salary",
        _skill_subset_hashes(sort_array("top_skills"), min_shared_skills).alias(
            "bridges"
        ),
    )
    ranked_roles = with_row_number(
        checkpoint(profiles), [desc("median_salary"), "role"], "rank"
    )
    targets = ranked_roles.withColumn("goal", col("rank") * _RANK_STEP).drop("role")
    with passing_stages(df.sparkSession) as materialize:
        while True:
            targets = materialize(_propagate_best_targets(targets))
            if targets.filter("improved").isEmpty():
                break
        targets = stage(targets.select("rank", "goal"))
    decoded_targets = ranked_roles.join(targets, "rank").select(
        "role",
        "median_salary",
        call_function("div", col("goal"), lit(_RANK_STEP)).alias("rank"),
        (col("goal") % _RANK_STEP).cast("int").alias("move_count"),
    )
    role_lookup = ranked_roles.select(
        "rank",
        col("role").alias("best_role"),
        col("median_salary").alias("best_salary"),
    )
    return lookup_join(decoded_targets, role_lookup, ["rank"]).select(
        "role", "median_salary", "best_role", "best_salary", "move_count"
    )


def _skill_subset_hashes(skills: Column, subset_size: int) -> Column:
    """Hash each combination of ``subset_size`` sorted top skills, with nulls where the array is too short."""
    return array(
        *(
            when(
                size(skills) > indices[-1],
                xxhash64(*(get(skills, index) for index in indices)),
            )
            for indices in combinations(range(TOP_SKILLS), subset_size)
        )
    )


def _propagate_best_targets(targets: DataFrame) -> DataFrame:
    """Propagate targets one hop from higher-paid roles. The window runs over one row per ``bridge`` and salary."""
    join_keys = ["bridge", "median_salary"]
    exploded = targets.withColumn("bridge", explode("bridges"))
    salary_window = Window.partitionBy("bridge").orderBy(desc("median_salary"))
    candidates = (
        exploded.filter(col("bridge").isNotNull())
        .groupBy(*join_keys)
        .agg(F.min("goal").alias("goal"))
        .select(
            *join_keys,
            (
                F.min("goal").over(
                    salary_window.rowsBetween(Window.unboundedPreceding, -1)
                )
                + 1
            ).alias("offer")
        )
    )
    return (
        lookup_join(exploded, candidates, join_keys, "left")
        .groupBy("rank", "median_salary", "bridges")
        .agg(
            F.min(least("goal", "offer")).alias("goal"),
            (F.min("offer") < F.min("goal")).alias("improved"),
        )
    )
