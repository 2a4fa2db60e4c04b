"""Small input tables covering edge cases. All data, including the malformed records, is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta

from firstrung.sources import schemas
from firstrung.sources.csv_files import MASTER_CSV
from tests.support import to_api_posting, posting, make_response, role_posting

TYPICAL_TITLES = [
    "Clerk",
    "admin assistant",
    "Cook/Clerk",
    "Engineer/Engineer",
    "r&d engineer - urgent",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "/",
    "N/A",
    "行政助理",
    "Senior Clerk",
    "AB12 - 7/ Clerk / Senior Clerk #x",
    'Clerk, "West"\r\n(day\nshift)',
    "\x1fclerk\x0b5.5\x1cdays\t--\n",
    "3d artist/3D Artist/Cook",
    "Admin Assistant up to $3000",
    "Clerk " * 400,
]
TYPICAL_SKILLS = [
    "Filing",
    "Typing",
    "Teamwork",
    "Audit",
    "Billing",
    "Payroll",
    "Cooking",
    "Welding",
]
EDGE_CASE_SKILLS = [
    None,
    "",
    " ",
    "filing",
    "Health, Safety",
    "Children's Care",
    'It\'s "x"',
    "[a]\\",
    "None",
    "￿",
    "😀",
]
EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2026-02-30",
    "03/02/2026",
    " 2026-02-03",
    "2026-2-3",
    "0000-01-01",
    "2026-02-03\n",
]
EDGE_CASE_TIMESTAMPS = [
    "2026-01-05",
    "2026-01-05_24-00-00",
    "2026-02-30_01-00-00",
    "2026-01-05_09-00-60",
    "x",
    "",
]
ROLES = [
    "Clerk",
    "clerk",
    "Clerk -",
    "Cook",
    'A, "B"\n',
    " Chef ",
    "厨师",
    "",
    "Engineer",
    "Enginer",
    "Engineers",
]
ROLES += ["Enginears", "C++ Developer", "C+ Developer", "Welder", "Baker"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    master = [_random_valid_posting(rng, f"m{i:x}") for i in range(420)]
    master += [_random_valid_posting(rng, uuid) for uuid in ("", " ", "M1", "😀", "￿")]
    master.append(
        posting("huge", salary_minimum=2**62, salary_maximum=2**63 - 1, title="Tycoon")
    )
    master.append(posting("ancient", posted_raw="1582-10-10"))
    master.append(posting("negative", salary_minimum=-5001, salary_maximum=2000))
    master.append(
        posting("long", skills=[*TYPICAL_SKILLS, *(f"Tool {i}" for i in range(150))])
    )
    master += [
        posting(f"copy{i}", posted_raw=f"2025-{1 + i % 3 * 2:02d}-05")
        for i in range(200)
    ]
    return {
        "job_master": master,
        "observations": _make_observations(rng),
        "api_responses": _make_responses(rng),
        "batch_files": _make_batch_files(rng),
        "role_postings": _make_role_postings(rng),
        "posting_reviews": _make_reviews(rng),
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_date(rng: random.Random) -> date:
    return date(2025, 9, 1) + timedelta(rng.randrange(260))


def _random_timestamp(rng: random.Random) -> str:
    return _maybe_edge_case(
        rng,
        f"{_random_date(rng)}_{rng.choice(['00-00-00', '02-30-00', '23-59-59'])}",
        EDGE_CASE_TIMESTAMPS,
    )


def _random_skills(rng: random.Random) -> list:
    return rng.choices(TYPICAL_SKILLS, k=rng.randrange(7)) + rng.choices(
        EDGE_CASE_SKILLS, k=rng.randrange(3)
    )


def _random_valid_posting(rng: random.Random, uuid: str | None) -> dict:
    min_salary = rng.choice([1, 1500, 2000, 2501, 4000])
    return posting(
        uuid,
        position=_maybe_edge_case(
            rng, "Executive", [None, "executive", "Manager", "Junior Executive"]
        ),
        title=rng.choice(TYPICAL_TITLES * 5 + EDGE_CASE_TITLES),
        salary_minimum=min_salary,
        salary_maximum=min_salary + rng.choice([499, 500, 2000]),
        salary_type=_maybe_edge_case(rng, "Monthly", [None, "monthly", "Hourly"]),
        employment_types=_maybe_edge_case(
            rng, ["Full Time"], [None, [], [None], ["Contract", "Contract"]]
        ),
        category=_maybe_edge_case(
            rng, rng.choice(["Admin", "Food"]), [None, "", "admin"]
        ),
        updated_at=_maybe_edge_case(rng, "2026-01-01T00:00:00", [None, ""]),
        posted_raw=_maybe_edge_case(
            rng,
            f"{_random_date(rng)}{rng.choice(['', 'T23:30:00-08:00', ' x'])}",
            EDGE_CASE_DATES,
        ),
        skills=_maybe_edge_case(rng, _random_skills(rng), [None, [], [None]]),
        scraped_raw=_random_timestamp(rng),
    )


def _random_observed_posting(rng: random.Random) -> dict:
    """Generate an observed posting. About a third share one hot key that switches between two versions."""
    if rng.random() < 1 / 3:
        return posting("hot", salary_maximum=rng.choice([3000] * 6 + [9000]))
    row = _random_valid_posting(
        rng, _maybe_edge_case(rng, f"m{rng.randrange(330, 480):x}", [None, ""])
    )
    bad_salaries = [
        {"salary_minimum": None},
        {"salary_maximum": None},
        {"salary_maximum": 0},
        {"salary_maximum": 1},
    ]
    return row | _maybe_edge_case(rng, {}, bad_salaries)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _make_observations(rng: random.Random) -> list[dict]:
    rows = []
    for batch_id in rng.sample(range(-5, 10**6), 25):
        timestamp = _random_timestamp(rng)
        rows += [
            _random_observed_posting(rng)
            | {"batch_id": batch_id, "seq": seq, "scraped_raw": timestamp}
            for seq in range(30)
        ]
    return _add_duplicates(rng, rows)


def _make_responses(rng: random.Random) -> list[dict]:
    bad_postings = [
        None,
        {},
        {
            "uuid": "bare",
            "skills": [None, {}],
            "categories": [],
            "tags": [[1, {"on": True}]],
        },
    ]
    edge_case_pages = [
        {"status": 429},
        {"status": 429},
        {"status": 500},
        {"body": '{"results": []}'},
    ]
    edge_case_pages += [
        {"body": body}
        for body in (
            None,
            "",
            "<html>",
            '{"results": [{}',
            '{"results": {}}',
            "[1]",
            "null",
        )
    ]
    edge_case_pages += [
        {"body": '{"results": [{}]} and more'},
        {"body": '{"results": [{}]}}'},
    ]
    rows = []
    for batch_id in range(0, 120, 3):
        timestamp = _random_timestamp(rng)
        for page in rng.sample(range(-1, 7), 5):
            results = [
                _maybe_edge_case(
                    rng, to_api_posting(_random_observed_posting(rng)), bad_postings
                )
                for _ in range(4)
            ]
            body = json.dumps(
                {"total": 4, "results": results}, indent=rng.choice([None, 1])
            )
            overrides = rng.choice(edge_case_pages) if rng.random() < 0.2 else {}
            rows.append(
                make_response(batch_id, page, scraped_raw=timestamp, body=body)
                | overrides
            )
    return _add_duplicates(rng, rows)


def to_batch_csv(rows: list[dict]) -> str:
    """Serialize rows in the CSV format used by archived batch files."""
    buffer = io.StringIO()
    records = ([row[name] for name in schemas.MASTER.names] for row in rows)
    csv.writer(buffer, lineterminator="\n").writerows([MASTER_CSV.header, *records])
    return buffer.getvalue()


def _make_batch_files(rng: random.Random) -> list[dict]:
    contents = [
        "",
        to_batch_csv([]),
        to_batch_csv([]) + '\n\na,b\n\nq,,,1,2.9,,,,,,,"open',
    ]
    for _ in range(20):
        content = to_batch_csv([_random_observed_posting(rng) for _ in range(12)])
        contents.append(
            content[: -rng.randrange(1, 90)] if rng.random() < 0.5 else content
        )
    return [
        {"file_name": f"batch_{i:03d}.csv", "content": content}
        for i, content in enumerate(contents)
    ]


def _make_role_postings(rng: random.Random) -> list[dict]:
    rows = [role_posting(f"bare{i}", "No Skills", 0, skills=[None]) for i in range(6)]
    rows += [
        role_posting(f"blank{i}", "Blank Skill", 2500 + i % 2, skills=[""])
        for i in range(6)
    ]
    rows.append(
        role_posting("ancient", posted_date=date(1582, 10, 10), category="History")
    )
    for i in range(600):
        roles = {
            rng.choice(ROLES + ["Clerk"] * 7)
            for _ in range(rng.choice([1, 1, 1, 1, 1, 1, 2, 3]))
        }
        shared_fields = _random_role_details(rng)
        for role in sorted(roles):
            # Rows for the same posting may differ in any column across roles.
            overrides = dict(
                rng.sample(list(_random_role_details(rng).items()), rng.randrange(2))
            )
            rows.append(role_posting(f"r{i}", role, **shared_fields | overrides))
    return _add_duplicates(rng, rows)


def _random_role_details(rng: random.Random) -> dict:
    posted_date = date(2024, 10, 1) + timedelta(rng.randrange(600))
    return {
        "position": rng.choice(["Executive", "Junior Executive"]),
        "category": rng.choice(["Admin", "Food", ""]),
        "employment_types": rng.choices(
            ["Full Time", "full time", "Contract", None], k=rng.randrange(3)
        ),
        "skills": _random_skills(rng),
        "salary_midpoint": _maybe_edge_case(
            rng, rng.randrange(20, 40) * 100 + rng.randrange(2), [0, -100, 36_000]
        ),
        "posted_date": posted_date,
        "last_seen_date": posted_date
        + timedelta(_maybe_edge_case(rng, rng.randrange(70), [-3, -45, 0, 900])),
    }


def _make_reviews(rng: random.Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "uuid": f"m{rng.randrange(480):x}",
            "reviewed_at": datetime(2026, 1, 1 + rng.randrange(3), tzinfo=UTC),
            "is_scam": rng.choice([True, False, False, None]),
        }
        for review_id in range(400)
    ]
