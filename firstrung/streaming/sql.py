"""DuckDB reference SQL for the expected contents of the live tables after all input is processed."""

from firstrung.plans.cleaning.sql import (
    IS_JUNIOR,
    MERGED_CLEAN_ROWS,
    MIDPOINT,
    clean_rows_sql,
)
from firstrung.plans.ingest.sql import (
    FLATTEN_POSTINGS,
    IS_VALID,
    MASTER_COLUMNS,
    SCRAPE_TIME,
)
from firstrung.plans.reports.sql import TIMEFRAME_REPORT, monthly_report_sql

_VALID = f"(SELECT DISTINCT * FROM observations WHERE {IS_VALID})"

STREAM_INGEST_JOB = f"""
SELECT {MASTER_COLUMNS}, batch_id FROM ({FLATTEN_POSTINGS}) WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC, page DESC, place DESC) = 1
"""

STREAM_CLEAN_TABLE = MERGED_CLEAN_ROWS

STREAM_MONTHLY_REPORT = (
    f"WITH clean AS ({MERGED_CLEAN_ROWS}) {monthly_report_sql('clean')}"
)

STREAM_NEW_POSTINGS = f"""
SELECT uuid, title, category, salary_minimum, salary_maximum, scraped_raw, batch_id
FROM {_VALID} ANTI JOIN job_master USING (uuid)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY batch_id, seq) = 1
"""

STREAM_PAY_CHANGES = f"""
SELECT uuid, midpoints[1] AS first_midpoint, midpoints[-1] AS latest_midpoint,
       list_min(midpoints) AS lowest_midpoint, list_max(midpoints) AS highest_midpoint,
       CASE WHEN latest_midpoint > first_midpoint THEN 'raised'
            WHEN latest_midpoint < first_midpoint THEN 'cut' ELSE 'reverted' END AS direction
FROM (SELECT uuid, list({MIDPOINT} ORDER BY batch_id, seq) AS midpoints
      FROM {_VALID} WHERE salary_type = 'Monthly' GROUP BY uuid)
WHERE list_unique(midpoints) > 1
"""

STREAM_PAY_ALERTS = f"""
SELECT DISTINCT uuid, role, salary_midpoint, median_salary AS role_median
FROM ({clean_rows_sql(_VALID)}) JOIN ({TIMEFRAME_REPORT}) USING (role)
WHERE timeframe = 'Last 6 Months' AND salary_midpoint >= 1.25 * median_salary
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT CAST({SCRAPE_TIME} AS DATE) AS scrape_day, category, count(*) AS sighting_count,
       count(DISTINCT uuid) AS posting_count, count(DISTINCT uuid) FILTER ({IS_JUNIOR}) AS junior_count
FROM {_VALID} WHERE scrape_day IS NOT NULL GROUP BY ALL
"""

STREAM_FETCH_HEALTH = f"""
SELECT window_start, count(*) AS page_count, count(*) FILTER (status = 429) AS rate_limited_count,
       count(*) FILTER (status NOT IN (200, 429)) AS error_count,
       count(*) FILTER (status = 200) / count(*) AS ok_share
FROM (SELECT status, CAST({SCRAPE_TIME} AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM (SELECT DISTINCT * FROM api_responses))
WHERE window_start IS NOT NULL GROUP BY ALL
"""
