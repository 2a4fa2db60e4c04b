"""DuckDB SQL equivalents of the posting lifetime queries."""

from firstrung.plans.cleaning.sql import POSTED_DATE
from firstrung.plans.ingest.sql import SCRAPE_TIME

_LISTINGS_CTE = """
listings AS (
    SELECT DISTINCT uuid, category, posted_date, last_seen_date
    FROM role_postings WHERE posted_date <= last_seen_date
)
"""

DAILY_OPEN_POSTINGS = f"""
WITH {_LISTINGS_CTE}, calendar AS (
    SELECT category, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM (SELECT category, min(posted_date) AS first_day, max(last_seen_date) AS last_day
          FROM listings GROUP BY category)
)
SELECT calendar.category, calendar_date,
       count(*) FILTER (posted_date = calendar_date) AS opened_count,
       count(*) FILTER (last_seen_date = calendar_date) AS closed_count,
       count(uuid) AS open_count
FROM calendar
LEFT JOIN listings
  ON listings.category = calendar.category AND calendar_date BETWEEN posted_date AND last_seen_date
GROUP BY ALL
"""

TIME_ON_PORTAL = f"""
WITH {_LISTINGS_CTE}, durations AS (
    SELECT category, CAST(last_seen_date - posted_date AS INTEGER) AS duration_days,
           (SELECT max(last_seen_date) FROM role_postings) - last_seen_date > 7 AS closed
    FROM listings
), steps AS (
    SELECT category, duration_days,
           (SELECT count(*) FROM durations AS longer
            WHERE longer.category = closings.category
              AND longer.duration_days >= closings.duration_days) AS at_risk,
           closed_count
    FROM (SELECT category, duration_days, count(*) AS closed_count
          FROM durations WHERE closed GROUP BY ALL) AS closings
)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY category ORDER BY duration_days)
          AS still_up_share
FROM steps
"""

LISTING_SPELLS = f"""
WITH sightings AS (
    SELECT DISTINCT uuid, scraped_raw, {SCRAPE_TIME} AS seen FROM observations
    WHERE uuid IS NOT NULL AND seen IS NOT NULL
), gaps AS (
    SELECT *, epoch(seen) - lag(epoch(seen)) OVER (PARTITION BY uuid ORDER BY seen) AS gap FROM sightings
), numbered AS (
    SELECT *, CAST(count(*) FILTER (gap IS NULL OR gap > 30 * 86400) OVER (PARTITION BY uuid ORDER BY seen)
                   AS INTEGER) AS spell_no
    FROM gaps
)
SELECT uuid, spell_no, min(scraped_raw) AS first_seen, max(scraped_raw) AS last_seen, count(*) AS sightings
FROM numbered GROUP BY ALL
"""

REPOST_CHAINS = f"""
WITH postings AS (
    SELECT uuid, title, category, list_sort(list_distinct(skills)) AS skill_set, {POSTED_DATE} AS posted
    FROM job_master WHERE title IS NOT NULL AND len(skill_set) > 0 AND posted IS NOT NULL
), gaps AS (
    SELECT *, posted - lag(posted) OVER (PARTITION BY title, category, skill_set ORDER BY posted, uuid) AS gap
    FROM postings
), chained AS (
    SELECT *, count(*) FILTER (gap > 45)
              OVER (PARTITION BY title, category, skill_set ORDER BY posted, uuid) AS chain_no
    FROM gaps
)
SELECT uuid, first_value(uuid) OVER in_chain AS first_uuid, row_number() OVER in_chain - 1 AS repost_no,
       count(*) OVER (PARTITION BY title, category, skill_set, chain_no) AS chain_size,
       CAST(posted - lag(posted) OVER in_chain AS INTEGER) AS gap_days
FROM chained
WINDOW in_chain AS (PARTITION BY title, category, skill_set, chain_no ORDER BY posted, uuid)
QUALIFY chain_size > 1
"""
