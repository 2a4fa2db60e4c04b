"""Test column expressions against known examples and Python's string and date functions."""

from datetime import date, datetime
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import levenshtein, transform

from firstrung.functions import dates, lists, pay, spelling, titles
from firstrung.plans.cleaning import sql as cleaning_sql
from firstrung.plans.cleaning.postings import with_roles
from firstrung.plans.cleaning.queries import normalize_titles
from tests.support import (
    enumerate_strings,
    assert_tables_equal,
    evaluate,
    make_df,
    posting,
    run_sql,
    tuples,
    write_tables,
)

TITLE_CASES = [
    (None, "", []),
    ("XY12 - admin assistant", "Admin Assistant", ["Admin Assistant"]),
    ("7/ HR EXECUTIVE NO INTERVIEW", "Hr Executive", ["Hr Executive"]),
    ("★ Data Analyst (Python) [West]", "Data Analyst", ["Data Analyst"]),
    ("!!URGENT HIRING Sales Executive #JOB1", "Sales Executive", ["Sales Executive"]),
    ("Accounts Assistant 5.5 days", "Accounts Assistant", ["Accounts Assistant"]),
    ("Cook 5 urgent days", "Cook", ["Cook"]),
    ("**Data Analyst** | Entry Level", "Data Analyst", ["Data Analyst"]),
    ("Senior Engineer", "Senior Engineer", []),
    ("Engineer / Senior Engineer", "Engineer / Senior Engineer", ["Engineer"]),
    (
        "hr executive/admin assistant",
        "Hr Executive/Admin Assistant",
        ["Hr Executive", "Admin Assistant"],
    ),
    ("r&d engineer", "R&D Engineer", ["R&D Engineer"]),
    ("3d artist", "3D Artist", []),
    ("Sales Executive - Urgent", "Sales Executive -", ["Sales Executive -"]),
    ("Engineer/Engineer", "Engineer/Engineer", ["Engineer", "Engineer"]),
    ("Clerk, Logistics", "Clerk, Logistics", []),
    ("C++ Developer -", "C++ Developer", ["C++ Developer"]),
    ("C# Developer", "C# Developer", []),
    ("Welder (Class (3) licence)", "Welder Licence)", []),
    ("Cook (day\rshift)", "Cook", ["Cook"]),
    ("Cook (day\nshift)", "Cook (Day Shift)", []),
    ("Fresh Graduate Engineer", "Fresh Graduate Engineer", ["Fresh Graduate Engineer"]),
    ("Sales Executive/", "Sales Executive/", ["Sales Executive"]),
    ("Cook / / Clerk", "Cook / / Clerk", ["Cook", "Clerk"]),
    ("(New) XY12 - Cashier", "Xy12 - Cashier", []),
    ("Café Crew", "Caf Crew", ["Caf Crew"]),
    ("24/7 Support", "7 Support", []),
    ("Urgent! Clerk", "! Clerk", []),
    ("Clerk urgent hiring now", "Clerk Now", ["Clerk Now"]),
    ("Seniority Analyst/Sr Analyst", "Seniority Analyst/Sr Analyst", ["Sr Analyst"]),
]

TITLE_FRAGMENTS = [
    *"()[]#*|/-_.! \n\r\x0b\x1fé",
    "AB",
    "12",
    "clerk",
    "days",
    "Day",
    "urgent",
    " hiring",
    " now",
]


def test_titles_are_normalised_and_split_into_roles(spark):
    assert evaluate(
        spark, titles.normalized_title, [case[0] for case in TITLE_CASES]
    ) == [case[1] for case in TITLE_CASES]
    df = make_df(
        spark,
        ((index, case[0]) for index, case in enumerate(TITLE_CASES)),
        "number int, title string",
    )
    actual = sorted(tuples(with_roles(df).select("number", "piece_no", "role")))
    assert [(index, role) for index, _, role in actual] == [
        (index, role) for index, case in enumerate(TITLE_CASES) for role in case[2]
    ]


@given(st.randoms(use_true_random=True))
def test_normalisation_of_random_titles_matches_reference_sql(
    spark, tmp_path_factory, rng
):
    random_titles = (
        "".join(rng.choices(TITLE_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    )
    master_rows = [
        posting(str(index), title=title) for index, title in enumerate(random_titles)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("titles"), job_master=master_rows)
    assert_tables_equal(
        normalize_titles(spark, data_dir),
        run_sql(cleaning_sql.NORMALIZE_TITLES, data_dir),
    )


def test_slogans_are_configurable_and_matched_literally(spark):
    raw_titles = ["Urgent Clerk a.s.a.p", "Clerk axsxaxp"]
    assert evaluate(
        spark, lambda title: titles.normalized_title(title, ["a.s.a.p"]), raw_titles
    ) == [
        "Urgent Clerk",
        "Clerk Axsxaxp",
    ]
    assert evaluate(
        spark, lambda title: titles.normalized_title(title, []), ["urgent clerk"]
    ) == ["Urgent Clerk"]


def test_very_long_title_is_fully_normalised(spark):
    title = "clerk" + " -" * 200_000 + " cook #tag"
    assert evaluate(spark, titles.normalized_title, [title]) == [
        "Clerk" + " -" * 200_000 + " Cook"
    ]


@given(
    st.lists(
        st.text(st.characters(codec="ascii", exclude_characters="\t")), min_size=30
    )
)
def test_capitalize_letter_runs_matches_python_str_title(spark, generated_texts):
    texts = generated_texts + enumerate_strings("aB3 &'", 4)
    assert evaluate(spark, titles.capitalize_letter_runs, texts) == [
        text.title() for text in texts
    ]


def test_parses_only_valid_iso_dates(spark):
    valid = [
        "2024-02-29",
        "2024-02-29T23:30:00-08:00",
        "2024-02-29 soon",
        "2024-02-29T",
    ]
    invalid = [
        None,
        "",
        "2025-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-290",
        "0000-01-01",
    ]
    invalid.append("\u0662\u0660\u0662\u0664-02-29")
    assert evaluate(spark, dates.leading_date, valid + invalid) == [
        date(2024, 2, 29)
    ] * len(valid) + [None] * len(invalid)


def test_parses_only_valid_timestamps(spark):
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    valid = ["2026-03-08_02-30-00", "2026-03-08_23-59-59"]
    invalid = [
        "2026-03-08",
        "2026-03-08_24-00-00",
        "2026-03-08_10-60-00",
        "2026-03-08 10:00:00",
        "2026-03-08_10-00-00\n",
    ]
    assert evaluate(spark, dates.stamp_date, valid + invalid) == [
        date(2026, 3, 8)
    ] * len(valid) + [None] * len(invalid)


@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=30))
def test_timestamps_and_months_round_trip_through_integers(spark, datetimes):
    timestamps = [dt.strftime(dates.TIMESTAMP_FORMAT) for dt in datetimes]
    assert (
        evaluate(
            spark,
            lambda ts: dates.seconds_to_timestamp(dates.timestamp_to_seconds(ts)),
            timestamps,
        )
        == timestamps
    )
    months = evaluate(
        spark,
        lambda ts: dates.format_month_number(dates.month_number(dates.stamp_date(ts))),
        timestamps,
    )
    assert (
        months
        == [ts[:7] for ts in timestamps]
        == [
            dates.month_number_to_string(dates.date_to_month_number(dt))
            for dt in datetimes
        ]
    )


@pytest.mark.parametrize(
    "stamp", ["2026-01-01", "2026-1-1_9-0-0", "../2026-01-01_09-00-00"]
)
def test_rejects_malformed_run_timestamp(stamp):
    with pytest.raises(ValueError):
        dates.checked_stamp(stamp)


def test_midpoints_truncate_toward_zero_without_overflow(spark):
    ranges_df = make_df(
        spark,
        [(2000, 3003), (-3003, 0), (2**63 - 2, 2**63 - 1), (None, 1)],
        "low long, high long",
    )
    midpoints = [
        row[0] for row in ranges_df.select(pay.salary_midpoint("low", "high")).collect()
    ]
    assert midpoints == [2501, -1501, 2**63 - 2, None]


def test_published_pay_rounds_half_to_even(spark):
    amounts = [2500.5, 2501.5, 2681.9, 1e12]
    assert evaluate(spark, lambda _: pay.round_pay("value"), amounts, "double") == [
        2500,
        2502,
        2682,
        None,
    ]


def test_parses_integers_from_strings(spark):
    texts = [
        "2500",
        "2500.0",
        "-7.9",
        "1e3",
        "9007199254740993",
        "N/A",
        "NaN",
        "2500d",
        "1e30",
        None,
    ]
    assert (
        evaluate(spark, pay.whole_number, texts)
        == [2500, 2500, -7, 1000, 2**53 + 1] + [None] * 5
    )


def make_edge_case_lists(alphabet: str) -> list:
    return [
        None,
        [],
        [None],
        ["None"],
        *([text, None, text] for text in enumerate_strings(alphabet, 3)),
    ]


def test_list_serialisation_matches_python_repr(spark):
    values = make_edge_case_lists("a '\"\\,[]\n\r\té😀")
    expected = [None if value is None else repr(value) for value in values]
    assert evaluate(spark, lists.to_list_text, values, "array<string>") == expected


def test_list_literals_are_parsed_losslessly(spark):
    values = make_edge_case_lists(
        "xU0 '\"\\,[]\n\r\té😀\x00\xa0\u2028\U0002fa1e\U000e0001"
    )
    texts = [None if value is None else repr(value) for value in values]
    assert evaluate(spark, lists.from_list_text, texts) == values


@given(st.lists(st.text(min_size=5), min_size=30))
def test_arbitrary_strings_round_trip_through_list_literals(spark, elements):
    assert evaluate(spark, lists.from_list_text, [repr(elements)]) == [elements]


def test_malformed_list_literals_parse_to_null(spark):
    malformed = [
        "Excel, Filing",
        "['a', 'b",
        "Nonesuch",
        "['a' 'b']",
        "['a'] x",
        "[1]",
        "[,]",
        r"['\xZZ']",
        "",
    ]
    actual = evaluate(
        spark, lists.from_list_text, [*malformed, "[ 'a',None, ]", repr(["a"] * 50_000)]
    )
    assert actual == [*[None] * len(malformed), ["a", None], ["a"] * 50_000]


def test_custom_date_formats_are_parsed_strictly(spark):
    texts = [
        "03/02/2026",
        "3/2/2026",
        "30/02/2026",
        "03/02/0000",
        "03/02/2026\n",
        "03.02.2026",
        None,
    ]
    actual = evaluate(spark, lambda text: dates.parse_date(text, "dd/MM/yyyy"), texts)
    assert actual == [date(2026, 2, 3), *[None] * 6]
    with pytest.raises(ValueError):
        dates.checked_date_format("dd MMM yyyy")


def test_legacy_list_literal_split_is_lossy(spark):
    texts = ["[]", "['Health, Safety', None]", '["Children\'s Care"]', None]
    assert evaluate(spark, lists.split_list_text, texts) == [
        [""],
        ["Health", "Safety", "None"],
        ['"Childrens Care"'],
        None,
    ]


@pytest.mark.parametrize("stem", ["worker", "w" * 61])
def test_words_share_typo_pattern_iff_edit_distance_is_one(spark, stem):
    words = [
        stem + "".join(suffix)
        for length in (2, 3, 4)
        for suffix in product("ab", repeat=length)
    ]
    patterns = evaluate(
        spark,
        lambda word: transform(
            spelling.typo_pattern_indices(word),
            lambda n: spelling.build_typo_pattern(word, n),
        ),
        words,
    )
    pairs = list(combinations(range(len(words)), 2))
    distances = evaluate(
        spark,
        lambda pair: levenshtein(pair[0], pair[1]),
        [[words[a], words[b]] for a, b in pairs],
        "array<string>",
    )
    assert [bool(set(patterns[a]) & set(patterns[b])) for a, b in pairs] == [
        distance == 1 for distance in distances
    ]
