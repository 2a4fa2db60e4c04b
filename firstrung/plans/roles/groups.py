"""Group related roles using connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    size,
    sort_array,
    struct,
)

from firstrung.functions.spelling import (
    typo_pattern_indices,
    build_typo_pattern,
    normalize_spelling,
)
from firstrung.operators.components import with_component
from firstrung.operators.itemsets import Baskets
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, stage
from firstrung.operators.ranking import first_per_key

# Two roles are treated as interchangeable if they co-occur in at least this many postings.
MIN_SHARED_POSTINGS = 2


def canonical_roles(df: DataFrame) -> DataFrame:
    """Map each role to its group's most frequent spelling (``canonical_role``) and size (``group_roles``).

    Roles are connected if, ignoring case and punctuation, they are equal or one edit apart.
    """
    posting_counts = df.groupBy("role").agg(count_distinct("uuid").alias("postings"))
    roles = checkpoint(posting_counts.withColumn("form", normalize_spelling("role")))
    normalized_role = col("form")
    patterns = (
        roles.select(normalized_role)
        .distinct()
        .select(
            normalized_role,
            explode(typo_pattern_indices(normalized_role)).alias("number"),
        )
        .select(
            normalized_role,
            build_typo_pattern(normalized_role, col("number")).alias("pattern"),
        )
    )
    edges = patterns.select(
        normalized_role,
        F.min(normalized_role).over(Window.partitionBy("pattern")).alias("similar"),
    )
    components = with_component(roles, "form", edges, "group")
    canonical_names = components.groupBy("group").agg(
        F.min(struct(-col("postings"), "role"))["role"].alias("canonical_role"),
        count("*").alias("group_roles"),
    )
    return stage(
        lookup_join(
            components.select("role", "group"), canonical_names, ["group"]
        ).drop("group")
    )


def spelling_groups(df: DataFrame) -> DataFrame:
    """Return :func:`canonical_roles` with ``group_postings``, each group's distinct posting count."""
    role_mapping = canonical_roles(df)
    posting_counts = (
        lookup_join(
            df.select("role", "uuid").distinct(), role_mapping, ["role"], "left"
        )
        .groupBy("canonical_role")
        .agg(count_distinct("uuid").alias("group_postings"))
    )
    return lookup_join(role_mapping, posting_counts, ["canonical_role"])


def respelled(df: DataFrame) -> DataFrame:
    """Replace roles in cleaned rows with their canonical spelling and deduplicate by posting and role."""
    mapped = lookup_join(df.distinct(), canonical_roles(df), ["role"], "left")
    deduplicated = first_per_key(mapped, ["uuid", "canonical_role"], ["role"])
    return deduplicated.withColumn("role", col("canonical_role")).select(*df.columns)


def find_role_families(
    df: DataFrame, min_shared: int = MIN_SHARED_POSTINGS
) -> DataFrame:
    """Assign each role to a family, its connected component in the title co-occurrence graph.

    A posting's roles all come from a single title, so the collected sets stay small.
    """
    posting_roles = df.groupBy("uuid").agg(
        sort_array(collect_set("role")).alias("roles")
    )
    multi_role_postings = checkpoint(
        posting_roles.filter(size("roles") > 1).drop("uuid")
    )
    edges = checkpoint(
        Baskets(multi_role_postings, "roles").frequent_pairs(min_shared).drop("baskets")
    )
    degrees = (
        edges.select(explode(array(*edges.columns)).alias("role"))
        .groupBy("role")
        .agg(count("*").alias("link_count"))
    )
    components = checkpoint(with_component(degrees, "role", edges, "family_role"))
    family_sizes = components.groupBy("family_role").agg(
        count("*").alias("family_size")
    )
    return (
        df.select("role")
        .distinct()
        .join(lookup_join(components, family_sizes, ["family_role"]), "role", "left")
        .select(
            "role",
            coalesce("family_role", "role").alias("family_role"),
            "family_size",
            "link_count",
        )
        .fillna({"family_size": 1, "link_count": 0})
    )
