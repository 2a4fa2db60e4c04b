"""DuckDB SQL reference implementations of the report queries."""

from firstrung.plans.cleaning.sql import (
    MERGED_CLEAN_ROWS,
    STORED_CLEAN_ROWS,
    clean_rows_sql,
)
from firstrung.plans.ingest.sql import master_from_files_sql
from firstrung.plans.skills.sql import SPLIT_SKILLS, top_skills_sql
from firstrung.sources.csv_files import MISSING_TOKENS

_STATISTICS = """
avg(salary_midpoint) AS avg_salary, median(salary_midpoint) AS median_salary,
count(DISTINCT uuid) AS job_count
"""
_ROUNDED = "CAST(avg_salary AS INTEGER) AS avg_salary, CAST(median_salary AS INTEGER) AS median_salary"


def _month_rows_sql(table: str) -> str:
    return f"""
    SELECT uuid, role, CAST(salary_midpoint AS DOUBLE) AS salary_midpoint,
           CAST(date_trunc('month', posted_date)
                + to_months(unnest(range(date_diff('month', posted_date, last_seen_date) + 1))) AS DATE) AS month
    FROM {table}
    """


def _timeframe_stats_sql(table: str, start_month: str, end_month: str) -> str:
    return f"""
    SELECT strftime(report, '%Y-%m') AS report_month, timeframe, role, {_STATISTICS}
    FROM ({_month_rows_sql(table)})
    JOIN (SELECT report, unnest(['YTD', 'Last Month', 'Last 6 Months', 'Last Year']) AS timeframe
          FROM generate_series(DATE '{start_month}-01', DATE '{end_month}-01', INTERVAL 1 MONTH) t(report))
      ON CASE timeframe WHEN 'YTD' THEN year(month) = year(report) AND month <= report
                        WHEN 'Last Month' THEN date_diff('month', month, report) = 1
                        WHEN 'Last 6 Months' THEN date_diff('month', month, report) BETWEEN 0 AND 5
                        ELSE year(month) = year(report) - 1 END
    GROUP BY ALL
    """


def _report_sql(table: str, statistics_sql: str, period_col: str) -> str:
    return f"""
    SELECT role, {_ROUNDED}, top_5_skills, job_count, {period_col}
    FROM ({statistics_sql}) LEFT JOIN ({top_skills_sql(table)}) USING (role)
    WHERE job_count >= 5
    """


def timeframe_report_sql(table: str) -> str:
    """Return SQL for the April 2026 timeframe report over a table of cleaned rows."""
    return _report_sql(
        table, _timeframe_stats_sql(table, "2026-04", "2026-04"), "timeframe"
    )


def monthly_report_sql(table: str) -> str:
    """Return SQL for the monthly report over a table of cleaned rows."""
    statistics_sql = f"""
    SELECT role, strftime(month, '%Y-%m') AS active_month, {_STATISTICS}
    FROM ({_month_rows_sql(table)}) GROUP BY ALL
    """
    return _report_sql(table, statistics_sql, "active_month")


ACTIVE_MONTHS = f"""
SELECT uuid, role, salary_midpoint, strftime(month, '%Y-%m') AS active_month
FROM ({_month_rows_sql("role_postings")})
"""

TIMEFRAME_STATS = f"""
SELECT * EXCLUDE (report_month) FROM ({_timeframe_stats_sql("role_postings", "2026-04", "2026-04")})
"""

TIMEFRAME_REPORT = timeframe_report_sql("role_postings")

REPORT_FROM_BATCH_FILES = f"""
WITH clean AS (SELECT * REPLACE ({SPLIT_SKILLS}) FROM ({clean_rows_sql(f"({master_from_files_sql(MISSING_TOKENS)})")}))
{timeframe_report_sql("clean")}
"""

PAST_REPORTS = f"""
SELECT report_month, timeframe, role, {_ROUNDED}, job_count
FROM ({_timeframe_stats_sql("role_postings", "2025-01", "2026-04")}) WHERE job_count >= 5
"""

REPORT_RESTATEMENTS = f"""
WITH stored AS ({STORED_CLEAN_ROWS}), merged AS ({MERGED_CLEAN_ROWS})
SELECT active_month, role,
       CASE WHEN before.job_count IS NULL THEN 'added' WHEN after.job_count IS NULL THEN 'removed'
            ELSE 'restated' END AS change_type,
       before.avg_salary AS old_avg_salary, after.avg_salary AS new_avg_salary,
       before.median_salary AS old_median_salary, after.median_salary AS new_median_salary,
       before.job_count AS old_job_count, after.job_count AS new_job_count
FROM ({monthly_report_sql("stored")}) AS before
FULL JOIN ({monthly_report_sql("merged")}) AS after USING (active_month, role)
WHERE before.avg_salary IS DISTINCT FROM after.avg_salary
   OR before.median_salary IS DISTINCT FROM after.median_salary
   OR before.job_count IS DISTINCT FROM after.job_count
"""

ROLE_PAY_TREND = f"""
WITH month_rows AS ({_month_rows_sql("role_postings")}),
months AS (SELECT role, month, {_STATISTICS} FROM month_rows GROUP BY ALL HAVING job_count >= 5)
SELECT this.role, strftime(this.month, '%Y-%m') AS active_month, this.job_count, this.avg_salary,
       this.avg_salary / nullif(month_ago.avg_salary, 0) AS month_ratio,
       this.avg_salary / nullif(year_ago.avg_salary, 0) AS year_ratio,
       (SELECT avg(salary_midpoint) FROM month_rows
        WHERE month_rows.role = this.role
          AND month_rows.month BETWEEN this.month - INTERVAL 2 MONTH AND this.month) AS three_month_avg
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.role = this.role AND month_ago.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.role = this.role AND year_ago.month = this.month - INTERVAL 1 YEAR
"""
