"""DuckDB SQL reference implementations of the role queries, using brute-force pairwise comparison."""

from firstrung.plans.reports.sql import timeframe_report_sql
from firstrung.plans.skills.sql import ROLE_SKILL_COUNTS, leading_skills

_REACHABILITY_CTE = """
reach(role, other) AS (
    SELECT role, role FROM roles
    UNION
    SELECT reach.role, links.other FROM reach JOIN links ON links.role = reach.other
)
"""

ROLE_SPELLING_GROUPS = f"""
WITH RECURSIVE roles AS (
    SELECT role, lower(regexp_replace(role, '[^A-Za-z+]', '', 'g')) AS form, count(DISTINCT uuid) AS postings
    FROM role_postings GROUP BY role
), links AS MATERIALIZED (
    SELECT a.role, b.role AS other
    FROM roles a JOIN roles b ON length(b.form) BETWEEN length(a.form) - 1 AND length(a.form) + 1
    WHERE a.form = b.form OR (least(length(a.form), length(b.form)) >= 8 AND levenshtein(a.form, b.form) = 1)
), {_REACHABILITY_CTE}, named AS (
    SELECT reach.role, first(other ORDER BY postings DESC, other) AS canonical_role, count(*) AS group_roles
    FROM reach JOIN roles ON roles.role = reach.other GROUP BY reach.role
)
SELECT role, canonical_role, group_roles, group_postings
FROM named
JOIN (SELECT canonical_role, count(DISTINCT uuid) AS group_postings
      FROM role_postings JOIN named USING (role) GROUP BY canonical_role) USING (canonical_role)
"""

REPORT_BY_CANONICAL_ROLE = f"""
WITH respelled AS (
    SELECT * REPLACE (canonical_role AS role)
    FROM (FROM role_postings JOIN ({ROLE_SPELLING_GROUPS}) USING (role)
          QUALIFY row_number() OVER (PARTITION BY uuid, canonical_role ORDER BY role) = 1)
)
{timeframe_report_sql("respelled")}
"""

ROLE_FAMILIES = f"""
WITH RECURSIVE postings AS (SELECT DISTINCT uuid, role FROM role_postings),
roles AS (SELECT DISTINCT role FROM postings),
links AS MATERIALIZED (
    SELECT a.role, b.role AS other FROM postings a JOIN postings b ON a.uuid = b.uuid AND a.role <> b.role
    GROUP BY ALL HAVING count(*) >= 2
), {_REACHABILITY_CTE}
SELECT role, min(other) AS family_role, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.role = reach.role) AS link_count
FROM reach GROUP BY role
"""

_SUPPORTED_ROLES_CTE = """
roles AS (
    SELECT role, median(salary_midpoint) AS median_salary
    FROM (SELECT DISTINCT * FROM role_postings) GROUP BY role HAVING count(*) >= 5
)
"""

SIMILAR_ROLES = f"""
WITH {_SUPPORTED_ROLES_CTE}, profiles AS (
    SELECT role, skill, freq / sqrt(sum(freq * freq) OVER (PARTITION BY role)) AS weight
    FROM ({ROLE_SKILL_COUNTS}) SEMI JOIN roles USING (role)
), pairs AS (
    SELECT a.role, b.role AS similar_role, sum(a.weight * b.weight) AS similarity
    FROM profiles a JOIN profiles b ON a.skill = b.skill AND a.role <> b.role GROUP BY ALL
)
SELECT role,
       CAST(row_number() OVER (PARTITION BY role ORDER BY round(similarity, 9) DESC, similar_role) AS INTEGER)
           AS similarity_rank,
       similar_role, similarity
FROM pairs QUALIFY similarity_rank <= 5
"""

CAREER_STEPS = f"""
WITH RECURSIVE {_SUPPORTED_ROLES_CTE}, tops AS (FROM ({leading_skills("role_postings")}) JOIN roles USING (role)),
moves AS MATERIALIZED (
    SELECT a.role, b.role AS other
    FROM tops a JOIN tops b ON a.skill = b.skill AND a.median_salary < b.median_salary
    GROUP BY ALL HAVING count(*) >= 3
), paths(role, other, move_count) AS (
    SELECT role, role, 0 FROM roles
    UNION
    SELECT paths.role, moves.other, move_count + 1 FROM paths JOIN moves ON moves.role = paths.other
)
SELECT paths.role, own.median_salary, other AS best_role, best.median_salary AS best_salary, move_count
FROM paths JOIN roles own ON own.role = paths.role JOIN roles best ON best.role = paths.other
QUALIFY row_number() OVER (PARTITION BY paths.role ORDER BY best.median_salary DESC, other, move_count) = 1
"""
