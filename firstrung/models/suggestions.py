"""Suggest additional skills that co-occur with those a posting lists.

The model is a table of association rules ("postings with skill A also list skill B") and their
confidence. A candidate's score is the sum of squared confidences of the rules matching the input
skills, so one strong rule outweighs the many weak rules that point to generic skills. Candidates are
identified by popularity rank, which is faster to aggregate on than a name and also breaks ties.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from firstrung.functions.lists import distinct_elements
from firstrung.models.training import is_held_out, report_metrics
from firstrung.operators.itemsets import Baskets
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint
from firstrung.operators.ordering import with_row_number
from firstrung.plans.skills.together import skill_sets
from firstrung.session import shuffle_partitions
from firstrung.sources.workspace import Workspace

SUGGESTIONS = 5
MIN_SKILLS = 3

# Minimum support (in postings) and confidence for a rule. A skill's confidences sum to less than the
# mean length of the lists containing it, which bounds its rule count at ten times that length.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.1

# Smoothing term added to a skill's posting count, so rare skills do not produce overconfident rules.
CONFIDENCE_PRIOR = 3

# Approximate number of input skills per scoring batch, and of batches per task.
SKILLS_PER_BATCH = 65_536
_BATCHES_PER_TASK = 8

# Fixed-point scale factor. Integer scores make sums independent of row order.
_SCORE_PARTS = 1_000_000

# Sentinel score on each skill's rule to itself, which excludes skills already in the input.
_VETO = -(1 << 62)


def suggest_skills(
    master: DataFrame, workspace: Workspace, top_k: int = SUGGESTIONS
) -> DataFrame:
    """Return up to ``top_k`` ranked suggestions for each posting with at least ``MIN_SKILLS`` skills.

    The first skill of each held-out posting is masked. The hit rate on masked skills is reported
    alongside that of a baseline that suggests the most popular skills.
    """
    train_baskets = Baskets(skill_sets(master.filter(~is_held_out())), "skills")
    model = workspace.table("models/suggestions").write(_fit(train_baskets)).read()

    skills = col("skills")
    postings = (
        master.select("uuid", distinct_elements("skills").alias("skills"))
        .filter(size(skills) >= MIN_SKILLS)
        .select(
            "uuid",
            when(is_held_out(), skills[0]).alias("hidden"),
            when(is_held_out(), F.slice(skills, 2, size(skills)))
            .otherwise(skills)
            .alias("shown"),
        )
    )
    skill_names = model.select(col("popularity").alias("candidate"), "skill")
    top_candidates = lookup_join(
        _select_top_candidates(postings, model, top_k), skill_names, ["candidate"]
    )
    suggestions = checkpoint(top_candidates.select("uuid", "suggestion_rank", "skill"))
    report_metrics(
        _hit_rates(postings.filter(is_held_out()), suggestions, model, top_k),
        workspace,
        "suggestions",
    )
    return suggestions


def _scored_candidate(candidate: Column, score: Column) -> Column:
    return struct(
        candidate.cast("long").alias("candidate"), score.cast("long").alias("score")
    )


def _fit(baskets: Baskets) -> DataFrame:
    """Return one row per ``skill`` with its 1-based ``popularity`` rank and scored consequents in ``offers``."""
    skills = with_row_number(
        baskets.item_counts.toDF("skill", "own"), [desc("own"), "skill"], "popularity"
    )
    both_directions = array(
        struct(col("item_1").alias("skill"), col("item_2").alias("offered")),
        struct(col("item_2").alias("skill"), col("item_1").alias("offered")),
    )
    pairs = baskets.frequent_pairs(MIN_SUPPORT).select(
        inline(both_directions), "baskets"
    )
    confidence = col("baskets") / (col("own") + CONFIDENCE_PRIOR)
    rules = lookup_join(pairs, skills, ["skill"], "left").filter(
        confidence >= MIN_CONFIDENCE
    )
    consequents = (
        lookup_join(
            rules, skills.drop("own").toDF("offered", "candidate"), ["offered"], "left"
        )
        .select(
            "skill",
            "popularity",
            _scored_candidate(col("candidate"), confidence**2 * _SCORE_PARTS).alias(
                "offer"
            ),
        )
        .union(
            skills.select(
                "skill", "popularity", _scored_candidate(col("popularity"), lit(_VETO))
            )
        )
    )
    return consequents.groupBy("skill", "popularity").agg(
        collect_list("offer").alias("offers")
    )


def _select_top_candidates(
    postings: DataFrame, model: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` candidates per posting, falling back to the most popular skills with a zero score.

    A posting fans out to hundreds of candidates, so each batch is cogrouped with the rules for its input
    skills and only the top candidates are emitted as rows. More postings increase the batch count, not
    the batch size. The scoring function is nested so that it is serialized with the task.
    """

    def score_batch(batch: pa.Table, rules: pa.Table) -> pa.Table:
        uuids = batch["uuid"].combine_chunks().dictionary_encode(null_encoding="encode")
        skills = batch["shown"].combine_chunks()
        uuid_codes = uuids.indices.to_numpy().astype(np.int64)
        sizes = skills.value_lengths().to_numpy()
        matches = (
            rules["offers"]
            .combine_chunks()
            .take(pc.index_in(skills.flatten(), rules["skill"].combine_chunks()))
        )
        consequents, scores = (
            column.to_numpy() for column in matches.flatten().flatten()
        )
        num_fallbacks = sizes + top_k
        fallbacks = (
            np.arange(num_fallbacks.sum())
            - (num_fallbacks.cumsum() - num_fallbacks).repeat(num_fallbacks)
            + 1
        )
        posting_ids = np.append(
            uuid_codes.repeat(sizes).repeat(matches.value_lengths().fill_null(0)),
            uuid_codes.repeat(num_fallbacks),
        )
        candidates = np.append(consequents, fallbacks)

        stride = candidates.max() + 1
        pair_keys, pair_indices = np.unique(
            posting_ids * stride + candidates, return_inverse=True
        )
        totals = np.zeros(len(pair_keys), np.int64)
        scored_indices = pair_indices[: len(scores)]
        np.add.at(totals, scored_indices, scores.clip(0))
        totals[scored_indices[scores == _VETO]] = _VETO
        (posting_ids, candidates), totals = (
            np.divmod(pair_keys[totals >= 0], stride),
            totals[totals >= 0],
        )

        ranks = np.arange(len(posting_ids)) - posting_ids.searchsorted(posting_ids) + 1
        top_indices = np.lexsort((-totals, posting_ids))[ranks <= top_k]
        return pa.table(
            {
                "uuid": uuids.dictionary.take(posting_ids[top_indices]),
                "suggestion_rank": ranks[ranks <= top_k].astype(np.int32),
                "candidate": candidates[top_indices],
            }
        )

    num_batches = (
        postings.agg(F.sum(size("shown"))).first()[0] or 0
    ) // SKILLS_PER_BATCH + 1
    num_partitions = max(
        shuffle_partitions(postings.sparkSession), num_batches // _BATCHES_PER_TASK
    )
    batch_id = pmod(xxhash64("uuid"), lit(num_batches))
    batched = postings.select(batch_id.alias("batch"), "uuid", "shown")
    batch_skills = postings.select(
        batch_id.alias("batch"), explode("shown").alias("skill")
    ).distinct()
    rules = lookup_join(batch_skills, model.select("skill", "offers"), ["skill"])
    batched, rules = (
        df.repartition(num_partitions, "batch").groupBy("batch")
        for df in (batched, rules)
    )
    return batched.cogroup(rules).applyInArrow(
        score_batch, "uuid string, suggestion_rank int, candidate long"
    )


def _hit_rates(
    test_df: DataFrame, suggestions: DataFrame, model: DataFrame, top_k: int
) -> DataFrame:
    """Compute hit rates for the model and for a baseline of the ``top_k`` most popular skills not in the input."""
    ranks = model.select("skill", "popularity")
    ranked = lookup_join(
        test_df, ranks.toDF("hidden", "hidden_rank"), ["hidden"], "left"
    )
    baseline_rank = col("hidden_rank") - count_if(
        col("popularity") < col("hidden_rank")
    )
    baseline = (
        lookup_join(
            ranked.withColumn("skill", explode("shown")), ranks, ["skill"], "left"
        )
        .groupBy("uuid", "hidden", "hidden_rank")
        .agg((baseline_rank <= top_k).alias("is_popular"))
        .withColumnRenamed("hidden", "skill")
    )
    held_out_count = count("*")
    return baseline.join(suggestions, ["uuid", "skill"], "left").agg(
        held_out_count.alias("held_out"),
        try_divide(count("suggestion_rank"), held_out_count).alias("hit_rate"),
        try_divide(count_if("is_popular"), held_out_count).alias("baseline_hit_rate"),
    )
