"""Tests for the posting transformations against hand-computed results, and for their physical plans."""

from datetime import date
from unittest.mock import patch

import pytest

from firstrung.cli import get_named_queries
from firstrung.operators import ordering
from firstrung.plans.cleaning.postings import clean_postings
from firstrung.plans.ingest import history, master, pages, quality
from firstrung.plans.lifetimes import returns
from firstrung.plans.reports import periods, published, statistics
from firstrung.plans.roles import moves, recovery
from firstrung.plans.skills.per_role import skill_frequencies, top_skills_text
from firstrung.rules import CleaningRules
from firstrung.sources import schemas
from firstrung.sources.tables import read_table
from tests.support import (
    executed_plans,
    make_df,
    make_observation,
    get_physical_plan,
    posting,
    make_response,
    role_posting,
    tuples,
)

FULL = {}
EMPTY = {"body": '{"results": []}'}
LIMITED = {"status": 429}
BROKEN = {"status": 500}


def test_pages_are_classified_in_order_within_each_batch(spark):
    batches = [
        (
            [FULL, LIMITED, FULL, EMPTY, FULL],
            "accepted rate_limited accepted end unreached",
        ),
        ([FULL, LIMITED, BROKEN, LIMITED], "discarded rate_limited error unreached"),
        ([FULL, EMPTY, BROKEN], "accepted end unreached"),
        (
            [FULL] * 5 + [BROKEN],
            "accepted accepted accepted accepted accepted unreached",
        ),
    ]
    rows = [
        make_response(batch, page, [posting()], **overrides)
        for batch, (page_overrides, _) in enumerate(batches)
        for page, overrides in enumerate(page_overrides)
    ]
    outcomes = sorted(
        tuples(pages.page_outcomes(make_df(spark, rows * 2, schemas.RESPONSE)))
    )
    assert [outcome for _, _, outcome, _ in outcomes] == " ".join(
        expected for _, expected in batches
    ).split()


def test_response_body_must_be_single_json_object(spark):
    # The malformed bodies deliberately extend or close any JSON wrapped around them.
    valid_body = '{"results":[{"uuid":"a"}]}'
    suffixes = [',"total":1', ",{}", "]}", "}", ",{}]} ", '],"x":[1', ',"whole":true}']
    invalid_bodies = [
        f'null,"page":{valid_body}',
        '{"results":[]},"a":{}',
        f"[{valid_body}]",
    ]
    bodies = [
        *(valid_body + suffix for suffix in suffixes),
        *invalid_bodies,
        f" {valid_body}\n",
    ]
    df = make_df(
        spark,
        [make_response(batch, 0, body=body) for batch, body in enumerate(bodies)],
        schemas.RESPONSE,
    )
    outcomes = [outcome for _, _, outcome, _ in sorted(tuples(pages.page_outcomes(df)))]
    assert outcomes == ["error"] * 10 + ["accepted"]
    assert tuples(quality.profile_json_fields(df)) == [
        ("2026-03", "uuid", "string", 1, 1)
    ]


def test_pages_are_deduplicated_with_too_many_batches_for_hash_aggregation(spark):
    rows = [
        make_response(batch, page, [posting(f"{batch}")])
        for batch in range(400)
        for page in range(2)
    ]
    df = make_df(spark, rows * 3, schemas.RESPONSE).repartition(2)
    assert pages.accepted_postings(pages.decode_pages(df)).count() == len(rows)


def test_type_mismatch_does_not_affect_other_fields_or_postings(spark):
    body = '{"results": [7, {"uuid": "a", "skills": 3, "salary": {"minimum": "?", "maximum": 9.0}}, {"uuid": "b"}]}'
    decoded_df = pages.decode_pages(
        make_df(spark, [make_response(1, 0, body=body)], schemas.RESPONSE)
    )
    assert tuples(
        decoded_df.select("place", "uuid", "salary_minimum", "salary_maximum", "skills")
    ) == [
        (0, None, None, None, None),
        (1, "a", None, 9, None),
        (2, "b", None, None, None),
    ]


def test_upsert_keeps_last_ingested_valid_row_regardless_of_timestamps(spark):
    observations = [
        make_observation(
            "a",
            1,
            9,
            title="first",
            updated_at="2030-01-01",
            scraped_raw="2030-01-01_00-00-00",
        ),
        make_observation("a", 2, 0, title="second"),
        make_observation("a", 2, 1, title=None),
        make_observation("a", 3, 0, title="fixed pay", salary_minimum=3000),
        make_observation("b", 1, 0, title="no pay", salary_maximum=None),
        make_observation("c", 1, 1, title="new"),
    ]
    master_df = make_df(
        spark,
        [posting("a", title="stored"), posting("b", title="stored")],
        schemas.MASTER,
    )
    updates_df = master.get_latest_valid_postings(
        make_df(spark, observations, schemas.OBSERVATION)
    )
    merged_df = master.upsert_with_actions(
        master_df.select(*reversed(master_df.columns)), updates_df
    )
    assert tuples(merged_df.select("uuid", "title", "merge_action")) == [
        ("a", None, "replaced"),
        ("b", "stored", "untouched"),
        ("c", "new", "inserted"),
    ]


def test_version_history_ignores_duplicates_and_invalid_rows_under_skew(
    spark, like_a_cluster
):
    titles = {None: "Clerk", 1: None, 2: None, 3: "", 4: "Clerk"}
    rows = [make_observation(None, 5), make_observation("hot", 6, salary_maximum=None)]
    expected = []
    for i, (uuid, rows_per_batch) in enumerate(
        {"hot": 60, "": 1, **{f"{n}": 1 for n in range(200)}}.items()
    ):
        seqs = range(100 * i, 100 * i + rows_per_batch)
        rows += [
            make_observation(uuid, batch, seq, title=title)
            for batch, title in titles.items()
            for seq in seqs
        ]
        expected += [
            (uuid, 1, "Clerk", None, 1, rows_per_batch),
            (uuid, 2, None, 1, 3, 2 * rows_per_batch),
            (uuid, 3, "", 3, 4, rows_per_batch),
            (uuid, 4, "Clerk", 4, None, rows_per_batch),
        ]
    history_df = history.version_history(
        make_df(spark, rows + rows[::2] + rows[::3], schemas.OBSERVATION).repartition(3)
    )
    result = history_df.select(
        "uuid", "version_no", "title", "from_batch_id", "until_batch_id", "sightings"
    )
    assert sorted(tuples(result)) == sorted(expected)


def test_column_profile_deduplicates_only_identical_rows(spark):
    rows = [
        make_observation("a", 1, 0, title="", skills=[]),
        make_observation("a", 1, 1, title="", skills=[]),
        make_observation(None, 1, 2, title=" ", skills=None),
        # Deliberately corrupt pairs: each shares a batch ID and sequence number but differs in null position.
        make_observation("b", 2, 0, title=None, position="Clerk"),
        make_observation("b", 2, 0, title="Clerk", position=None),
        make_observation("", None, None, skills=[None, "Filing"]),
        make_observation("", None, None, skills=["Filing", None]),
        make_observation("c", 3, 0, title=None, scraped_raw=None),
    ]
    profile_df = quality.profile_columns(
        make_df(spark, rows * 3, schemas.OBSERVATION).repartition(3)
    )
    metrics = {
        (month, col_name): counts for month, col_name, *counts in tuples(profile_df)
    }
    assert len(metrics) == 22
    assert metrics["2026-03", "uuid"] == [7, 1, 2, 3, 1]
    assert metrics["2026-03", "title"] == [7, 1, 2, 3, 5]
    assert metrics["2026-03", "skills"] == [7, 1, 2, 4, 2]
    assert metrics["2026-03", "salary_minimum"] == [7, 0, 0, 1, None]
    assert metrics[None, "title"] == [1, 1, 0, 0, None]


def test_cleaning_rules_are_configurable(spark):
    rows = [
        posting("at the floor", salary_minimum=1000, salary_maximum=2000),
        posting("below it", salary_minimum=1000, salary_maximum=1999),
        posting(
            "hourly",
            position="Crew",
            salary_type="Hourly",
            salary_minimum=10,
            salary_maximum=15,
        ),
    ]
    master_df = make_df(spark, rows, schemas.MASTER)
    assert tuples(clean_postings(master_df).select("uuid")) == [("at the floor",)]
    hourly_rules = CleaningRules(
        junior_levels=("Crew",), pay_period="Hourly", pay_floor=12
    )
    assert tuples(
        clean_postings(master_df, hourly_rules).select("uuid", "salary_midpoint")
    ) == [("hourly", 12)]


def test_reports_match_hand_computed_values(spark):
    clerks = [
        (
            "a",
            2000,
            date(2024, 12, 20),
            date(2025, 3, 2),
            ["Excel", "Filing", "Typing"],
        ),
        ("b", 2500, date(2025, 1, 5), date(2025, 2, 10), ["Excel", "Filing"]),
        ("c", 2501, date(2025, 2, 1), date(2025, 2, 28), ["Excel", "Audit"]),
        ("d", 3000, date(2025, 2, 14), date(2025, 3, 1), ["Excel", "Billing"]),
        ("e", 4000, date(2025, 2, 20), date(2025, 3, 10), ["Payroll"]),
        ("f", 9000, date(2025, 3, 5), date(2025, 2, 27), ["Typing", "Filing"]),
    ]
    df = make_df(
        spark,
        [
            role_posting(u, pay=pay, posted_date=a, last_seen_date=b, skills=skills)
            for u, pay, a, b, skills in clerks
        ],
        schemas.ROLE_POSTING,
    )
    spans_df = statistics.pay_spans(df)
    skills_df = top_skills_text(skill_frequencies(df))
    stats_df = statistics.period_statistics(
        spans_df, periods.timeframes(date(2025, 3, 15))
    )
    top_skills = "Excel, Filing, Typing, Audit, Billing"
    assert tuples(published.timeframe_report(stats_df, skills_df)) == [
        ("Clerk", 2682, 2500, top_skills, 5, "Last 6 Months"),
        ("Clerk", 2750, 2500, top_skills, 5, "YTD"),
        ("Clerk", 2800, 2501, top_skills, 5, "Last Month"),
    ]
    monthly_df = published.monthly_report(
        statistics.monthly_statistics(spans_df), skills_df
    )
    assert tuples(monthly_df) == [("Clerk", 2800, 2501, top_skills, 5, "2025-02")]


def test_january_timeframes_include_december_except_ytd():
    december = 2025 * 12 + 11
    matching_timeframes = {
        name
        for name, start, end in periods.timeframes(date(2026, 1, 31))
        if start <= december <= end
    }
    assert matching_timeframes == {"Last Month", "Last 6 Months", "Last Year"}


def test_leaderboard_filters_by_timeframe_and_breaks_ties_by_role(spark):
    rows = [
        ("B", 3000, "YTD"),
        ("A", 3000, "YTD"),
        ("C", 2000, "YTD"),
        ("D", 9000, "Last Year"),
    ]
    df = make_df(
        spark,
        [(role, pay, pay, None, 1200, period) for role, pay, period in rows],
        schemas.TIMEFRAME_REPORT,
    )
    assert tuples(published.leaderboards(df, date(2031, 1, 1), "YTD", roles=2)) == [
        ("YTD", 1, "A", 3000, "YTD 2031", "1200 jobs"),
        ("YTD", 2, "B", 3000, "YTD 2031", "1200 jobs"),
    ]
    with pytest.raises(ValueError, match="Unknown timeframe"):
        published.leaderboards(df, date(2031, 1, 1), "Last Week")


def test_session_continues_across_gap_of_exactly_thirty_days(spark):
    times = ["2026-02-20_09-00-00", "2026-03-22_09-00-00", "2026-04-21_09-00-01"]
    df = make_df(
        spark,
        [make_observation("a", n, scraped_raw=ts) for n, ts in enumerate(times)],
        schemas.OBSERVATION,
    )
    assert tuples(returns.sessionize_observations(df)) == [
        ("a", 1, times[0], times[1], 2),
        ("a", 2, times[2], times[2], 1),
    ]


def test_career_paths_use_fewest_moves_and_strictly_increase_pay(spark):
    role_profiles = {
        "Start": (1000, "abc"),
        "Second": (2000, "abcde"),
        "Detour": (2500, "bcdef"),
        "Third": (3000, "cdefg"),
        "Top": (4000, "efg"),
        "Top Too": (4000, "efgz"),
        "Out Of Reach": (9000, "abxy"),
    }
    rows = [
        role_posting(f"{role}{i}", role, pay, skills=list(skills))
        for role, (pay, skills) in role_profiles.items()
        for i in range(5)
    ]
    result = moves.find_best_reachable_roles(
        make_df(spark, rows, schemas.ROLE_POSTING)
    ).select("role", "best_role", "move_count")
    assert {role: destination for role, *destination in tuples(result)} == {
        "Start": ["Top", 3],
        "Second": ["Top", 2],
        "Detour": ["Top", 2],
        "Third": ["Top", 1],
        "Top": ["Top", 0],
        "Top Too": ["Top Too", 0],
        "Out Of Reach": ["Out Of Reach", 0],
    }


def test_recovers_roles_for_rejected_titles_by_title_or_skill_match(spark):
    role_skills = {
        "Assistant": ["Filing"],
        "Legal Assistant": ["Contracts"],
        "Cook": ["Baking"],
    }
    rows = [
        posting(f"{role}{n}", title=role, skills=skills)
        for role, skills in role_skills.items()
        for n in range(5)
    ]
    rows += [
        posting("figure", title="Legal Assistant up to $3510"),
        posting("mixed", title="Senior Legal Assistant/Cook, West"),
        posting("script", title="厨师", skills=["Baking", None]),
        posting("blank", title=None, skills=None),
        posting("senior", title="Senior Cook"),
        posting("manager", title="Cook, West", position="Manager"),
    ]
    assert tuples(
        recovery.recover_roles(make_df(spark, rows, schemas.MASTER)).drop("title")
    ) == [
        ("blank", None, "none", None),
        ("figure", "Legal Assistant", "title", 0.5),
        ("mixed", "Cook", "title", 0.5),
        ("script", "Cook", "skills", 0.5),
    ]


def test_cleaning_pushes_down_filters_without_shuffle(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plan = get_physical_plan(
        clean_postings(read_table(spark, sample_dir, "job_master"))
    )
    assert "Exchange" not in plan
    for predicate in (
        "In(position",
        "EqualTo(salary_type,Monthly)",
        "GreaterThanOrEqual(salary_maximum,2000)",
    ):
        assert predicate in plan


@pytest.mark.parametrize(
    "name",
    [
        "extract_roles",
        "clean_drop_reasons",
        "rejected_title_pieces",
        "role_skills_from_text",
    ],
)
def test_titles_are_normalised_once_without_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(get_named_queries()[name](spark, sample_dir))
    assert plan.count("initcap") == 1
    assert "Python" not in plan


def test_response_bodies_are_parsed_once_and_shuffled_once(spark, sample_dir):
    plan = get_physical_plan(get_named_queries()["flatten_postings"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert plan.count('":true}]}') == 1
    assert plan.count("from_json") == 2


def test_pay_statistics_use_single_scan_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(get_named_queries()["timeframe_stats"](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "skills" not in plan
    assert "Join" not in plan


def test_upsert_scans_each_input_once(spark, sample_dir, like_a_cluster):
    master_df, observations_df = (
        read_table(spark, sample_dir, name) for name in ("job_master", "observations")
    )
    plan = get_physical_plan(
        master.upsert_with_actions(
            master_df, master.get_latest_valid_postings(observations_df)
        )
    )
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


def test_version_history_range_partitions_only_hot_keys_and_shuffles_others_once(
    spark, sample_dir
):
    observations_df = read_table(spark, sample_dir, "observations")
    hot_uuid = (
        observations_df.groupBy("uuid")
        .count()
        .orderBy("count", ascending=False)
        .first()
        .uuid
    )
    with patch.object(ordering, "sliced", wraps=ordering.sliced) as sliced_spy:
        plan = get_physical_plan(history.version_history(observations_df))
    uuids = tuples(sliced_spy.call_args.args[0].select("uuid"))
    assert uuids.count((hot_uuid,)) > 0.9 * len(uuids)
    post_scan_plan, _ = plan.split("FileScan")
    assert (post_scan_plan.count("Exchange"), post_scan_plan.count("Sort")) == (1, 1)


def test_column_profile_scans_once_without_shuffling_full_rows(spark, sample_dir):
    plan = get_physical_plan(
        get_named_queries()["observation_profile"](spark, sample_dir)
    )
    _, pre_explode_plan = plan.split("Generate")
    assert plan.count("FileScan") == 1
    assert "Exchange" not in pre_explode_plan


def test_frequent_titles_scan_once_without_single_partition_exchange(spark, sample_dir):
    with executed_plans(spark) as plans:
        quality.find_frequent_titles(
            read_table(spark, sample_dir, "observations")
        ).collect()
    (scan_plan,) = (plan for plan in plans if "observations.parquet" in plan)
    assert "partial_count" in scan_plan and "SinglePartition" not in scan_plan
