"""Infer a known role for junior postings whose titles do not parse to a valid role.

Most such titles still contain a role next to a salary, location or comma, so the longest word n-gram
that matches a known role is used. Unmatched titles, such as those in non-Latin scripts, fall back
to skill-based matching. Both methods use equi-joins to avoid a cross join of titles and roles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
)

from firstrung.functions.lists import distinct_elements
from firstrung.functions.titles import is_role, mentions_senior, split_title
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint
from firstrung.operators.ranking import top_n_per_group
from firstrung.plans.cleaning.postings import is_junior, with_clean_title
from firstrung.rules import DEFAULT_RULES, MIN_POSTINGS, CleaningRules

# Minimum share of a skill's postings a role needs to be a candidate. Caps fan-out at 50 roles per skill.
MIN_SKILL_SHARE = 0.02

# Smoothing term added to each skill's posting count, so that rare skills are not overweighted.
SKILL_PRIOR = 5


def recover_roles(
    master: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Return one row per junior posting without a role, excluding titles with only senior roles.

    ``recovered_role`` is a role with at least ``min_postings`` junior postings, or null.
    ``method`` is ``title``, ``skills`` or ``none``. ``confidence``, from 0 to 1, is the fraction of
    the title segment's words that matched, or the mean weight of the posting's skills for the role.
    """
    title_segments = array_remove(array_distinct(split_title(col("title_clean"))), "")
    junior_postings = checkpoint(
        with_clean_title(master.filter(is_junior(rules)), rules).select(
            "uuid",
            "title",
            title_segments.alias("pieces"),
            distinct_elements("skills").alias("skills"),
        )
    )
    labelled = junior_postings.select(explode("pieces").alias("role"), "skills").filter(
        is_role(col("role"))
    )
    posting_counts = labelled.groupBy("role").agg(count("*").alias("postings"))
    known_roles = checkpoint(posting_counts.filter(col("postings") >= min_postings))
    is_senior_only = (size("pieces") > 0) & forall("pieces", mentions_senior)
    rejected = junior_postings.filter(~exists("pieces", is_role) & ~is_senior_only)

    with_title_matches = checkpoint(
        rejected.join(_match_by_title(rejected, known_roles), "uuid", "left")
    )
    training_rows = lookup_join(labelled, known_roles, ["role"], "left_semi")
    skill_matches = _match_by_skills(
        with_title_matches.filter(col("by_title").isNull()), training_rows
    )
    match = coalesce("by_title", "by_skills")
    method = (
        when(col("by_title").isNotNull(), "title")
        .when(match.isNotNull(), "skills")
        .otherwise("none")
    )
    return with_title_matches.join(skill_matches, "uuid", "left").select(
        "uuid",
        "title",
        match["role"].alias("recovered_role"),
        method.alias("method"),
        match["confidence"].alias("confidence"),
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit("[A-Za-z&+]+"), 0)


def _match_by_title(rejected: DataFrame, known_roles: DataFrame) -> DataFrame:
    """Find the longest known role matching a word n-gram in a title segment. Ties go to the earliest."""
    tokenized_roles = known_roles.withColumn("run", _extract_words("role")).filter(
        size("run") > 0
    )
    role_lookup = top_n_per_group(
        tokenized_roles, ["run"], [desc("postings"), "role"], 1, "spelling"
    )
    max_ngram_length = role_lookup.select(F.max(size("run"))).scalar()
    ngrams = (
        rejected.select("uuid", posexplode("pieces").alias("piece_no", "piece"))
        .filter(~mentions_senior(col("piece")))
        .select(
            "uuid",
            "piece_no",
            _extract_words("piece").alias("words"),
            coalesce(max_ngram_length, lit(1)).alias("longest"),
        )
        .select("*", posexplode("words").alias("start", "word"))
        .withColumn(
            "length",
            explode(sequence(lit(1), least("longest", size("words") - col("start")))),
        )
        .select(
            "uuid",
            "length",
            "piece_no",
            "start",
            F.slice("words", col("start") + 1, col("length")).alias("run"),
            (col("length") / size("words")).alias("confidence"),
        )
    )
    order_by = [desc("length"), "piece_no", "start"]
    best_matches = top_n_per_group(
        lookup_join(ngrams, role_lookup, ["run"]), ["uuid"], order_by, 1, "place"
    )
    return best_matches.select("uuid", struct("role", "confidence").alias("by_title"))


def _match_by_skills(rejected: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Find each posting's top-scoring role, weighting skills by their role distribution in ``training_rows``."""
    skill_role_counts = (
        training_rows.select("role", explode("skills").alias("skill"))
        .groupBy("skill", "role")
        .count()
    )
    skill_totals = skill_role_counts.groupBy("skill").agg(F.sum("count").alias("total"))
    skill_weights = (
        lookup_join(skill_role_counts, skill_totals, ["skill"])
        .select(
            "skill", "role", (col("count") / (col("total") + SKILL_PRIOR)).alias("vote")
        )
        .filter(col("vote") >= MIN_SKILL_SHARE)
    )
    posting_skills = rejected.select(
        "uuid", size("skills").alias("voters"), explode("skills").alias("skill")
    )
    scores = (
        lookup_join(posting_skills, skill_weights, ["skill"])
        .groupBy("uuid", "role")
        .agg(F.round(F.sum(col("vote") / col("voters")), 9).alias("confidence"))
    )
    best_matches = top_n_per_group(
        scores, ["uuid"], [desc("confidence"), "role"], 1, "place"
    )
    return best_matches.select("uuid", struct("role", "confidence").alias("by_skills"))
