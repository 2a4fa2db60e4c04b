"""DuckDB SQL reference queries for the batch job results."""

from firstrung.plans.cleaning.sql import (
    MERGED_CLEAN_ROWS,
    STORED_CLEAN_ROWS,
    clean_rows_sql,
)
from firstrung.plans.ingest.sql import (
    FLATTEN_POSTINGS,
    IS_VALID,
    MASTER_FROM_FILES,
    merged_master_sql,
)
from firstrung.plans.reports import sql as reports
from firstrung.plans.skills.sql import ROLE_SKILL_COUNTS, TOP_SKILLS
from firstrung.sources.sql import FILE_RECORDS, list_text_sql

INGEST_JOB = merged_master_sql(
    f"(SELECT *, [page, place] AS seq FROM ({FLATTEN_POSTINGS}))"
)

CLEAN_JOB = STORED_CLEAN_ROWS

ANALYSIS_JOB = reports.TIMEFRAME_REPORT

FULL_REFRESH_JOB = f"WITH clean AS ({clean_rows_sql(f'({INGEST_JOB})')}) {reports.timeframe_report_sql('clean')}"

MONTHLY_REPORT = reports.monthly_report_sql("role_postings")

REPORT_BACKFILL = reports.PAST_REPORTS

CHART_LEADERBOARDS = f"""
SELECT timeframe,
       CAST(row_number() OVER (PARTITION BY timeframe ORDER BY avg_salary DESC, role) AS INTEGER) AS pay_rank,
       role, avg_salary, replace(timeframe, 'YTD', 'YTD 2026') AS timeframe_label, job_count || ' jobs' AS bar_text
FROM ({ANALYSIS_JOB}) QUALIFY pay_rank <= 10
"""

_MASTER_AT_NEW_YEAR = merged_master_sql(
    "(FROM observations WHERE scraped_raw < '2026')"
)

SNAPSHOT_HISTORY = " UNION ALL ".join(
    f"SELECT '{version}' AS clean_version, uuid, role, salary_midpoint, posted_date, last_seen_date FROM ({query})"
    for version, query in {
        "2026-01-01_09-00-00": STORED_CLEAN_ROWS,
        "2026-06-01_09-00-00": clean_rows_sql(f"({_MASTER_AT_NEW_YEAR})"),
        "current": MERGED_CLEAN_ROWS,
    }.items()
)

LAYER_TABLES_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT role) AS role_count FROM ({query})"
    for name, query in {
        "bronze.clean_jobs": "FROM role_postings",
        "silver.role_skills": ROLE_SKILL_COUNTS,
        "silver.top5_skills": TOP_SKILLS,
        "silver.job_months": reports.ACTIVE_MONTHS,
        "silver.timeframe_table": reports.TIMEFRAME_STATS,
        "gold.combined_output": ANALYSIS_JOB,
        "gold.monthly_output": MONTHLY_REPORT,
    }.items()
)

VALIDATE_OBSERVATIONS = """
SELECT DISTINCT batch_id, seq, uuid, salary_minimum, salary_maximum,
       CASE WHEN uuid IS NULL THEN 'no_uuid'
            WHEN salary_minimum IS NULL OR salary_maximum IS NULL THEN 'no_salary'
            WHEN salary_minimum = salary_maximum THEN 'fixed_salary'
            WHEN salary_minimum > salary_maximum THEN 'reversed_salary'
            ELSE 'valid' END AS verdict
FROM observations
"""

UPSERT_MASTER = f"""
SELECT *, CASE WHEN uuid NOT IN (SELECT uuid FROM job_master) THEN 'inserted'
               WHEN uuid IN (SELECT uuid FROM observations WHERE {IS_VALID}) THEN 'replaced'
               ELSE 'untouched' END AS merge_action
FROM ({merged_master_sql()})
"""

POSTING_VERSIONS = f"""
WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY batch_id, seq) AS arrival,
           row_number() OVER (PARTITION BY uuid, title, position, salary_minimum, salary_maximum, salary_type
                              ORDER BY batch_id, seq) AS arrival_among_equals
    FROM (SELECT DISTINCT * FROM observations WHERE {IS_VALID})
)
SELECT uuid, row_number() OVER in_order AS version_no,
       title, position, salary_minimum, salary_maximum, salary_type,
       min(batch_id) AS from_batch_id, lead(min(batch_id)) OVER in_order AS until_batch_id, count(*) AS sightings
FROM sightings
GROUP BY uuid, title, position, salary_minimum, salary_maximum, salary_type, arrival - arrival_among_equals
WINDOW in_order AS (PARTITION BY uuid ORDER BY min(arrival))
"""

IMPORT_BATCH_FILES = FILE_RECORDS

REBUILD_MASTER_FROM_FILES = MASTER_FROM_FILES

TAKEDOWN_JOB = f"""
WITH blocked AS (
    SELECT uuid, last(review_id ORDER BY reviewed_at, review_id) AS blocking_review_id
    FROM posting_reviews WHERE is_scam IS NOT NULL
    GROUP BY uuid HAVING last(is_scam ORDER BY reviewed_at, review_id)
), held AS (
    SELECT uuid, count(*) FILTER (place = 1) AS archived, count(*) FILTER (place = 2) AS stored,
           count(*) FILTER (place = 3) AS cleaned
    FROM (SELECT uuid, 1 AS place FROM ({VALIDATE_OBSERVATIONS}) WHERE verdict = 'valid'
          UNION ALL SELECT uuid, 2 FROM ({merged_master_sql()})
          UNION ALL SELECT uuid, 3 FROM ({MERGED_CLEAN_ROWS}))
    GROUP BY uuid
)
SELECT uuid, blocking_review_id, coalesce(archived, 0) AS archive_removed, coalesce(stored, 0) AS master_removed,
       coalesce(cleaned, 0) AS clean_removed, 0::BIGINT AS rows_left
FROM blocked LEFT JOIN held USING (uuid)
UNION ALL SELECT uuid, NULL, 0, 0, 0, archived + stored + cleaned FROM held ANTI JOIN blocked USING (uuid)
"""

EXPORT_MASTER_CSV = f"""
SELECT nullif(uuid, '') AS uuid, nullif(position, '') AS position, nullif(title, '') AS title,
       salary_minimum, salary_maximum, nullif(salary_type, '') AS salary_type,
       {list_text_sql("employment_types")} AS employment_types, nullif(category, '') AS category,
       nullif(updated_at, '') AS updated_at, nullif(posted_raw, '') AS posted_raw,
       {list_text_sql("skills")} AS skills, nullif(scraped_raw, '') AS scraped_raw
FROM job_master
"""
