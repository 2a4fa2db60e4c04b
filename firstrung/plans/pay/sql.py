"""DuckDB SQL equivalents of the pay queries."""

_POSTINGS_CTE = "postings AS (SELECT DISTINCT * FROM role_postings)"

ROLE_PAY_BANDS = f"""
WITH {_POSTINGS_CTE}
SELECT role, position, count(*) AS job_count,
       quantile_cont(salary_midpoint, 0.1) AS p10, quantile_cont(salary_midpoint, 0.25) AS p25,
       quantile_cont(salary_midpoint, 0.5) AS p50, quantile_cont(salary_midpoint, 0.75) AS p75,
       quantile_cont(salary_midpoint, 0.9) AS p90
FROM postings GROUP BY role, position HAVING count(*) >= 5
"""

PAY_CUBE = """
SELECT category, position, posted_year, count(*) AS job_count,
       avg(salary_midpoint) AS avg_salary, median(salary_midpoint) AS median_salary
FROM (SELECT DISTINCT uuid, category, position, posted_date, salary_midpoint,
             CAST(year(posted_date) AS INTEGER) AS posted_year
      FROM role_postings)
GROUP BY CUBE (category, position, posted_year) HAVING count(*) > 0
"""

EMPLOYMENT_TYPE_MIX = f"""
WITH {_POSTINGS_CTE}
SELECT role, employment_type, count(*) AS job_count, count(*) / role_count AS role_share,
       median(salary_midpoint) AS median_salary
FROM (SELECT *, unnest(list_distinct(employment_types)) AS employment_type
      FROM (SELECT *, count(*) OVER (PARTITION BY role) AS role_count FROM postings))
WHERE role_count >= 5
GROUP BY role, employment_type, role_count
"""

PAY_OUTLIERS = f"""
WITH {_POSTINGS_CTE}, centred AS (
    SELECT uuid, role, salary_midpoint, median(salary_midpoint) OVER (PARTITION BY role) AS role_median
    FROM postings QUALIFY count(*) OVER (PARTITION BY role) >= 5
)
SELECT *, median(abs(salary_midpoint - role_median)) OVER (PARTITION BY role) AS role_spread,
       CASE WHEN salary_midpoint > role_median THEN 'high' ELSE 'low' END AS direction
FROM centred
QUALIFY role_spread > 0 AND abs(salary_midpoint - role_median) > 5 * role_spread
"""

PAY_AGAINST_RECENT_PEERS = f"""
WITH {_POSTINGS_CTE}
SELECT uuid, role, salary_midpoint, count(*) OVER peers AS peer_count,
       CASE WHEN peer_count >= 5 THEN avg(salary_midpoint) OVER peers END AS peer_avg,
       salary_midpoint / nullif(peer_avg, 0) AS pay_ratio
FROM postings
WINDOW peers AS (PARTITION BY role ORDER BY posted_date
                 RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
