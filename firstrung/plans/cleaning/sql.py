"""Reference DuckDB SQL for the cleaning queries."""

from firstrung.plans.ingest.sql import MASTER_COLUMNS, SCRAPE_TIME, merged_master_sql
from firstrung.rules import JUNIOR_LEVELS, SLOGANS

IS_JUNIOR = f"position IN {JUNIOR_LEVELS}"
MIDPOINT = "CAST((CAST(salary_minimum AS HUGEINT) + salary_maximum) // 2 AS BIGINT)"
POSTED_DATE = r"""
CASE WHEN regexp_matches(posted_raw, '^\d{4}-\d\d-\d\d($|T| )') AND posted_raw >= '0001'
     THEN TRY_CAST(left(posted_raw, 10) AS DATE) END
"""
_LAST_SEEN_DATE = f"CAST({SCRAPE_TIME} AS DATE)"
_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in MASTER_COLUMNS.split(", ")
)
_IS_ROLE = "(regexp_full_match(piece, '[A-Za-z &+-]+') AND piece NOT ILIKE '%senior%')"


def _title_clean() -> str:
    whitespace = r"\x09-\x0d\x1c-\x20"
    substitutions = [
        (r"[^[:ascii:]]+", " "),
        (r"\([^)\n]*\)", " "),
        (r"\[[^\]\n]*\]", " "),
        (rf"^[A-Z]{{1,5}}[0-9]{{1,5}}[{whitespace}]*-[{whitespace}]*", ""),
        (rf"^[0-9]+[{whitespace}]*/[{whitespace}]*", ""),
        (r"#\w+", " "),
        (r"^\W+", ""),
        (rf"[-{whitespace}]+$", ""),
        *((rf"(?i)\b{slogan}\b", " ") for slogan in SLOGANS),
        (rf"(?i)\b[0-9]+(\.[0-9]+)?[{whitespace}]*days?\b", " "),
        (r"[*|]", " "),
        (rf"[{whitespace}]+", " "),
    ]
    title_expr = "coalesce(title, '')"
    for pattern, replacement in substitutions:
        title_expr = f"regexp_replace({title_expr}, '{pattern}', '{replacement}', 'g')"
    tokens_expr = (
        f"regexp_extract_all(lower(trim({title_expr}, ' ')), '[a-z]+|[^a-z]+')"
    )
    return f"coalesce(array_to_string([upper(run[1]) || run[2:] FOR run IN {tokens_expr}], ''), '')"


def _pieces(master: str) -> str:
    return f"""
    SELECT *, trim(unnest(string_split(title_clean, '/')), ' ') AS piece,
           CAST(generate_subscripts(string_split(title_clean, '/'), 1) AS INTEGER) AS piece_no
    FROM (SELECT *, {_title_clean()} AS title_clean FROM {master})
    """


def role_rows_sql(master: str) -> str:
    """Return SQL that expands ``master`` to one row per role occurrence."""
    return f"SELECT *, piece AS role FROM ({_pieces(master)}) WHERE {_IS_ROLE}"


def clean_rows_sql(master: str) -> str:
    """Return SQL that builds the clean table from ``master``."""
    return f"""
    SELECT uuid, position, title, salary_minimum, salary_maximum, salary_type, employment_types, category,
           updated_at, {POSTED_DATE} AS posted_date, skills, {_LAST_SEEN_DATE} AS last_seen_date,
           title_clean, {MIDPOINT} AS salary_midpoint, role
    FROM ({role_rows_sql(master)})
    WHERE {IS_JUNIOR} AND salary_type = 'Monthly' AND salary_maximum >= 2000 AND {_IS_COMPLETE}
      AND posted_date IS NOT NULL AND last_seen_date IS NOT NULL
    """


STORED_CLEAN_ROWS = clean_rows_sql("job_master")
MERGED_CLEAN_ROWS = clean_rows_sql(f"({merged_master_sql()})")

NORMALIZE_TITLES = f"SELECT uuid, {_title_clean()} AS title_clean FROM job_master"

EXTRACT_ROLES = f"SELECT uuid, piece_no, role FROM ({role_rows_sql('job_master')})"

NORMALIZE_DATES = f"""
SELECT uuid, {POSTED_DATE} AS posted_date, {_LAST_SEEN_DATE} AS last_seen_date,
       posted_date IS NOT NULL AND last_seen_date IS NOT NULL AS usable
FROM job_master
"""

JUNIOR_PAY_RANKING = f"""
SELECT uuid, position, salary_type, {MIDPOINT} AS salary_midpoint,
       row_number() OVER (ORDER BY {MIDPOINT} DESC, uuid) AS pay_rank
FROM job_master WHERE {IS_JUNIOR}
"""

CLEAN_DROP_REASONS = f"""
SELECT category, reason, count(*) AS posting_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM (SELECT category,
             CASE WHEN ({IS_JUNIOR}) IS NOT TRUE THEN 'level'
                  WHEN uuid NOT IN (SELECT uuid FROM ({EXTRACT_ROLES})) THEN 'no_role'
                  WHEN NOT usable THEN 'bad_date'
                  WHEN salary_type IS DISTINCT FROM 'Monthly' THEN 'pay_period'
                  WHEN salary_maximum < 2000 THEN 'pay_floor'
                  WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete'
                  ELSE 'kept' END AS reason
      FROM job_master JOIN ({NORMALIZE_DATES}) USING (uuid))
GROUP BY category, reason
"""

REJECTED_TITLE_PIECES = f"""
WITH pieces AS (
    SELECT uuid, piece, {_IS_ROLE} AS kept, bool_or({_IS_ROLE}) OVER (PARTITION BY uuid) AS has_role
    FROM ({_pieces("job_master")}) WHERE {IS_JUNIOR} AND piece <> ''
)
SELECT piece, CASE WHEN piece ILIKE '%senior%' THEN 'senior' ELSE 'characters' END AS reason,
       count(DISTINCT uuid) AS posting_count, count(DISTINCT uuid) FILTER (NOT has_role) AS lost_count,
       min(uuid) AS example_uuid
FROM pieces WHERE NOT kept GROUP BY piece
"""

CLEAN_CHANGES = f"""
WITH before AS (SELECT DISTINCT * FROM ({STORED_CLEAN_ROWS})),
after AS (SELECT DISTINCT * FROM ({MERGED_CLEAN_ROWS})),
same_content AS (
    SELECT uuid, role, true AS same
    FROM (SELECT * EXCLUDE (last_seen_date) FROM before INTERSECT SELECT * EXCLUDE (last_seen_date) FROM after)
)
SELECT uuid, role,
       CASE WHEN before.title IS NULL THEN 'added' WHEN after.title IS NULL THEN 'removed'
            WHEN same THEN 'seen_again' ELSE 'edited' END AS change_type,
       before.salary_midpoint AS old_midpoint, after.salary_midpoint AS new_midpoint
FROM before FULL JOIN after USING (uuid, role) LEFT JOIN same_content USING (uuid, role)
WHERE same IS NULL OR before.last_seen_date <> after.last_seen_date
"""
