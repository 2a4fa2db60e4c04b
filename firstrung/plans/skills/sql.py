"""DuckDB SQL equivalents of the skill queries."""

from firstrung.plans.cleaning.sql import role_rows_sql
from firstrung.plans.ingest.sql import MASTER_FROM_FILES


def _skill_frequencies_sql(relation: str) -> str:
    return f"""
    SELECT role, skill, count(*) AS freq
    FROM (SELECT role, unnest(skills) AS skill FROM {relation}) WHERE skill IS NOT NULL GROUP BY ALL
    """


def leading_skills(relation: str) -> str:
    """Build SQL for each role's five most frequent skills, one per row."""
    return f"FROM ({_skill_frequencies_sql(relation)}) QUALIFY row_number() OVER (PARTITION BY role ORDER BY freq DESC, skill) <= 5"


def top_skills_sql(relation: str) -> str:
    """Build SQL for each role's top skills as a comma-separated string."""
    return f"""
    SELECT role, string_agg(skill, ', ' ORDER BY freq DESC, skill) AS top_5_skills
    FROM ({leading_skills(relation)}) GROUP BY role
    """


ROLE_SKILL_COUNTS = _skill_frequencies_sql("role_postings")

TOP_SKILLS = top_skills_sql("role_postings")

SPLIT_SKILLS = (
    r"string_split(regexp_replace(skills, '[\[\]'']', '', 'g'), ', ') AS skills"
)

ROLE_SKILLS_FROM_TEXT = _skill_frequencies_sql(
    f"(SELECT role, {SPLIT_SKILLS} FROM ({role_rows_sql(f'({MASTER_FROM_FILES})')}))"
)

_POSTINGS_CTE = """
postings AS (SELECT DISTINCT * FROM role_postings),
listed AS (SELECT *, unnest(list_distinct(skills)) AS skill FROM postings)
"""

TIMEFRAME_TOP_SKILLS = """
WITH timeframes(timeframe, first_day, last_day) AS (
    VALUES ('YTD', DATE '2026-01-01', DATE '2026-04-30'), ('Last Month', DATE '2026-03-01', DATE '2026-03-31'),
           ('Last Year', DATE '2025-01-01', DATE '2025-12-31'),
           ('Last 6 Months', DATE '2025-11-01', DATE '2026-04-30')
), members AS (
    SELECT timeframe, role, skills, count(*) OVER (PARTITION BY timeframe, role) AS job_count
    FROM (SELECT DISTINCT * FROM role_postings WHERE date_diff('month', posted_date, last_seen_date) >= 0)
    JOIN timeframes ON posted_date <= last_day AND last_seen_date >= first_day
)
SELECT timeframe, role,
       CAST(row_number() OVER (PARTITION BY timeframe, role ORDER BY count(*) DESC, skill) AS INTEGER) AS skill_rank,
       skill, count(*) AS posting_count, count(*) / job_count AS posting_share
FROM (SELECT *, unnest(list_distinct(skills)) AS skill FROM members WHERE job_count >= 5)
GROUP BY timeframe, role, skill, job_count
QUALIFY skill_rank <= 5
"""

DISTINCTIVE_SKILLS = f"""
WITH {_POSTINGS_CTE}, lifts AS (
    SELECT role, skill, posting_count,
           posting_count * (SELECT count(*) FROM postings) / (role_count * skill_count) AS lift
    FROM (SELECT role, skill, count(*) AS posting_count FROM listed GROUP BY ALL HAVING count(*) >= 5)
    JOIN (SELECT role, count(*) AS role_count FROM postings GROUP BY role) USING (role)
    JOIN (SELECT skill, count(*) AS skill_count FROM listed GROUP BY skill) USING (skill)
)
SELECT role,
       CAST(row_number() OVER (PARTITION BY role ORDER BY lift DESC, posting_count DESC, skill) AS INTEGER)
           AS skill_rank,
       skill, posting_count, lift
FROM lifts QUALIFY skill_rank <= 5
"""

_PERIOD_COUNTS = """
count(DISTINCT uuid) FILTER (posted_date BETWEEN '2025-11-01' AND '2026-04-30') AS recent_count,
count(DISTINCT uuid) FILTER (posted_date BETWEEN '2024-11-01' AND '2025-04-30') AS earlier_count
"""

RISING_SKILLS = f"""
WITH {_POSTINGS_CTE}
SELECT category, skill, part.recent_count, part.earlier_count,
       CASE WHEN part.earlier_count > 0 AND whole.recent_count > 0
            THEN (part.recent_count / whole.recent_count) / (part.earlier_count / whole.earlier_count)
       END AS share_ratio
FROM (SELECT category, skill, {_PERIOD_COUNTS} FROM listed GROUP BY ALL) AS part
JOIN (SELECT category, {_PERIOD_COUNTS} FROM postings GROUP BY ALL) AS whole USING (category)
WHERE part.recent_count >= 5 OR part.earlier_count >= 5
"""

SKILL_PAY_PREMIUM = f"""
WITH {_POSTINGS_CTE}
SELECT role, skill, with_count, role_count - with_count AS without_count, with_pay / with_count AS avg_with,
       (role_pay - with_pay) / without_count AS avg_without, avg_with / nullif(avg_without, 0) AS pay_ratio
FROM (SELECT role, skill, count(*) AS with_count, sum(salary_midpoint) AS with_pay FROM listed GROUP BY ALL)
JOIN (SELECT role, count(*) AS role_count, sum(salary_midpoint) AS role_pay FROM postings GROUP BY ALL)
USING (role)
WHERE with_count >= 5 AND without_count >= 5
"""

_POSTING_SKILLS_CTE = """
asked AS (SELECT uuid, unnest(list_distinct(skills)) AS skill FROM job_master),
taken AS (SELECT count(DISTINCT uuid) FROM asked)
"""

SKILL_PAIRS = f"""
WITH {_POSTING_SKILLS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS postings FROM asked)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count,
       a.postings AS a_count, b.postings AS b_count, count(*) * (FROM taken) / (a.postings * b.postings) AS lift
FROM counted a JOIN counted b ON a.uuid = b.uuid AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings HAVING count(*) >= 5
"""

SKILL_BUNDLES = f"""
WITH RECURSIVE {_POSTING_SKILLS_CTE}, common AS (
    FROM asked QUALIFY count(*) OVER (PARTITION BY skill) * 200 >= (FROM taken)
), subsets AS (
    SELECT uuid, [skill] AS members FROM common
    UNION ALL
    SELECT uuid, list_append(members, skill) FROM subsets JOIN common USING (uuid)
    WHERE len(members) < 4 AND skill > members[-1]
)
SELECT members[1] AS skill_1, members[2] AS skill_2, members[3] AS skill_3, members[4] AS skill_4,
       count(*) AS posting_count, count(*) / (FROM taken) AS posting_share
FROM subsets WHERE len(members) > 1
GROUP BY members HAVING count(*) >= 5 AND count(*) * 200 >= (FROM taken)
"""
