"""DuckDB SQL equivalents of the feed and master table queries."""

from firstrung.sources.sql import FILE_RECORDS

MASTER_COLUMNS = (
    "uuid, position, title, salary_minimum, salary_maximum, salary_type, employment_types, "
    "category, updated_at, posted_raw, skills, scraped_raw"
)
IS_VALID = "uuid IS NOT NULL AND salary_maximum > salary_minimum"
SCRAPE_TIME = r"""
CASE WHEN regexp_full_match(scraped_raw, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d') AND scraped_raw >= '0001'
     THEN try_strptime(scraped_raw, '%Y-%m-%d_%H-%M-%S') END
"""

_PAGES = """
SELECT *, CASE WHEN status = 200 AND json_type(parsed, '$.results') = 'ARRAY'
               THEN json_extract(parsed, '$.results[*]') END AS results
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM api_responses)
"""

GATE_PAGES = f"""
WITH alone AS (
    SELECT batch_id, page, len(results) AS result_count,
           CASE WHEN page NOT BETWEEN 0 AND 4 THEN 'unreached'
                WHEN status = 429 THEN 'rate_limited'
                WHEN results IS NULL THEN 'error'
                WHEN len(results) = 0 THEN 'end' END AS own_outcome
    FROM ({_PAGES})
), reached AS (
    SELECT batch_id, page, result_count,
           CASE WHEN EXISTS (FROM alone earlier
                             WHERE earlier.batch_id = alone.batch_id AND earlier.page < alone.page
                               AND earlier.own_outcome IN ('error', 'end'))
                THEN 'unreached' ELSE own_outcome END AS known_outcome
    FROM alone
), failures AS (SELECT batch_id, 'discarded' AS fate FROM reached WHERE known_outcome = 'error')
SELECT batch_id, page, coalesce(known_outcome, fate, 'accepted') AS outcome,
       CAST(CASE WHEN outcome = 'accepted' THEN result_count ELSE 0 END AS INTEGER) AS posting_count
FROM reached LEFT JOIN failures USING (batch_id)
"""

FLATTEN_POSTINGS = f"""
SELECT batch_id, page, CAST(place AS INTEGER) AS place,
       posting ->> '$.uuid' AS uuid,
       posting ->> '$.positionLevels[0].position' AS position,
       posting ->> '$.title' AS title,
       CAST(posting ->> '$.salary.minimum' AS BIGINT) AS salary_minimum,
       CAST(posting ->> '$.salary.maximum' AS BIGINT) AS salary_maximum,
       posting ->> '$.salary.type.salaryType' AS salary_type,
       CASE WHEN json_type(posting, '$.employmentTypes') = 'ARRAY'
            THEN [entry ->> '$.employmentType' FOR entry IN json_extract(posting, '$.employmentTypes[*]')]
       END AS employment_types,
       posting ->> '$.categories[0].category' AS category,
       posting ->> '$.metadata.updatedAt' AS updated_at,
       posting ->> '$.metadata.newPostingDate' AS posted_raw,
       CASE WHEN json_type(posting, '$.skills') = 'ARRAY'
            THEN [entry ->> '$.skill' FOR entry IN json_extract(posting, '$.skills[*]')] END AS skills,
       scraped_raw
FROM (SELECT batch_id, page, scraped_raw, unnest(results) AS posting,
             generate_subscripts(results, 1) - 1 AS place
      FROM ({_PAGES}) JOIN ({GATE_PAGES}) USING (batch_id, page)
      WHERE outcome = 'accepted')
"""

INGEST_COUNTS = f"""
WITH postings AS ({FLATTEN_POSTINGS}), valid AS (FROM postings WHERE {IS_VALID}),
batches AS (SELECT batch_id, bool_or(outcome = 'error') AS failed FROM ({GATE_PAGES}) GROUP BY batch_id),
counted AS (
    SELECT *,
           (SELECT count(*) FROM postings WHERE postings.batch_id = batches.batch_id) AS fetched_count,
           (SELECT count(*) FROM valid WHERE valid.batch_id = batches.batch_id) AS valid_count,
           (SELECT count(*)
            FROM (SELECT min(batch_id) AS first_batch
                  FROM valid ANTI JOIN job_master USING (uuid) GROUP BY uuid)
            WHERE first_batch = batches.batch_id) AS added_count
    FROM batches
)
SELECT *, CAST((SELECT count(*) FROM job_master) + sum(added_count) OVER (ORDER BY batch_id) AS BIGINT)
          AS master_size
FROM counted
"""


def merged_master_sql(observations: str = "observations") -> str:
    """Build SQL that returns ``job_master`` with the given observations upserted."""
    return f"""
    SELECT {MASTER_COLUMNS}
    FROM (FROM job_master UNION ALL BY NAME FROM {observations} WHERE {IS_VALID})
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
    """


MASTER_AS_OF = f"""
WITH candidates AS (
    SELECT *, unnest([DATE '2025-10-01', DATE '2026-01-01', DATE '2026-04-01']) AS cutoff_date
    FROM (FROM job_master UNION ALL BY NAME FROM observations WHERE {IS_VALID})
)
SELECT cutoff_date, uuid, title, salary_minimum, salary_maximum, scraped_raw, batch_id
FROM candidates
WHERE batch_id IS NULL OR {SCRAPE_TIME} < cutoff_date
QUALIFY row_number() OVER (PARTITION BY cutoff_date, uuid ORDER BY batch_id DESC NULLS LAST, seq DESC) = 1
"""

RESPONSE_FIELD_CENSUS = rf"""
WITH postings AS (
    SELECT *, row_number() OVER () AS posting_no
    FROM (SELECT left(scraped_raw, 7) AS scrape_month, unnest(results) AS posting FROM ({_PAGES}))
    WHERE json_type(posting) = 'OBJECT'
)
SELECT scrape_month, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS value_count, count(DISTINCT posting_no) AS posting_count
FROM postings, LATERAL json_tree(posting) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL
"""

_LENGTH_EXPRESSIONS = {
    **dict.fromkeys(MASTER_COLUMNS.split(", "), "length({})"),
    **dict.fromkeys(("salary_minimum", "salary_maximum"), "NULL"),
}

OBSERVATION_PROFILE = " UNION ALL ".join(f"""
    SELECT left(scraped_raw, 7) AS scrape_month, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({length_expr.format(name)} = 0) AS empty_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST(max({length_expr.format(name)}) AS INTEGER) AS max_length
    FROM (SELECT DISTINCT * FROM observations) GROUP BY 1
    """ for name, length_expr in _LENGTH_EXPRESSIONS.items() if name != "scraped_raw")

FREQUENT_TITLES = """
SELECT title, count(*) AS sighting_count
FROM observations WHERE title IS NOT NULL
GROUP BY title
HAVING count(*) * 1000 >= (SELECT count(title) FROM observations)
"""


def master_from_files_sql(null_tokens: tuple[str, ...] = ()) -> str:
    """Build SQL that reconstructs the master table from archived files, treating ``null_tokens`` as null."""
    text_cols = [
        name
        for name in MASTER_COLUMNS.split(", ")
        if name not in ("salary_minimum", "salary_maximum")
    ]
    exprs = ", ".join(
        f"if(list_contains({list(null_tokens)}, {name}), NULL, {name}) AS {name}"
        for name in text_cols
    )
    return f"""
    SELECT {MASTER_COLUMNS}, file_name FROM (SELECT * REPLACE ({exprs}) FROM ({FILE_RECORDS})) WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY file_name DESC, record_no DESC) = 1
    """


MASTER_FROM_FILES = master_from_files_sql()
