"""Skill co-occurrence: pairs, frequent itemsets, graph analysis and posting similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from firstrung.functions.lists import sorted_distinct_elements
from firstrung.operators import networks
from firstrung.operators.itemsets import Baskets
from firstrung.operators.jaccard import find_nearest_sets
from firstrung.operators.joins import lookup_join
from firstrung.rules import MIN_POSTINGS

MIN_BUNDLE_SUPPORT = Fraction(5, 1000)
MAX_BUNDLE_SIZE = 4


def skill_sets(master: DataFrame) -> DataFrame:
    """Return ``uuid`` and sorted, distinct ``skills`` for each posting with at least one skill."""
    has_skill = array_max("skills").isNotNull()
    return master.filter(has_skill).select(
        "uuid", sorted_distinct_elements("skills").alias("skills")
    )


def skill_links(master: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Return pairs ``skill_a`` < ``skill_b`` with a ``pair_count`` of at least ``min_postings``."""
    return _frequent_skill_pairs(Baskets(skill_sets(master), "skills"), min_postings)


def _frequent_skill_pairs(baskets: Baskets, min_postings: int) -> DataFrame:
    return baskets.frequent_pairs(min_postings).toDF("skill_a", "skill_b", "pair_count")


def pair_lifts(master: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Return :func:`skill_links` with per-skill counts and ``lift`` (observed / expected co-occurrence)."""
    baskets = Baskets(skill_sets(master), "skills")
    pairs = _frequent_skill_pairs(baskets, min_postings)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            baskets.item_counts.toDF(f"skill_{side}", f"{side}_count"),
            [f"skill_{side}"],
            "left",
        )
    return pairs.withColumn(
        "lift", col("pair_count") / col("a_count") * baskets.total / col("b_count")
    )


def find_frequent_skill_sets(
    master: DataFrame,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    max_size: int = MAX_BUNDLE_SIZE,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Find sets of two to ``max_size`` skills that occur in at least ``min_support`` of postings with skills."""
    baskets = Baskets(skill_sets(master), "skills")
    itemsets = baskets.frequent_sets(
        max(min_postings, math.ceil(min_support * baskets.total)), max_size
    )
    bundles = itemsets.toDF(
        *(f"skill_{position}" for position in range(1, max_size + 1)), "posting_count"
    )
    return bundles.withColumn("posting_share", col("posting_count") / baskets.total)


def centrality(master: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Compute PageRank for each skill in the :func:`skill_links` graph."""
    return networks.pagerank(skill_links(master, min_postings)).toDF(
        "skill", "link_count", "centrality"
    )


def cluster_skills(master: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Detect communities of frequently co-occurring skills, each labelled with its first skill."""
    return networks.detect_communities(
        skill_links(master, min_postings)
    ).withColumnRenamed("node", "skill")


def find_similar_postings(master: DataFrame) -> DataFrame:
    """Match each posting that has skills to another by the Jaccard similarity of their skill sets."""
    return find_nearest_sets(skill_sets(master)).toDF(
        "uuid", "similar_uuid", "similarity"
    )
