"""DuckDB SQL for parsing archived CSV files and serializing list columns for export."""

from firstrung.sources import schemas

_QUOTED_FIELD = '"(?:[^"]|"")*"'
_UNQUOTED_FIELD = r'(?:[^",\n][^,\n]*)?'
_FIELD = f"(?:{_QUOTED_FIELD})?{_UNQUOTED_FIELD}"
_UNCLOSED_QUOTE = '"(?:[^"]|"")*$'
_MASTER_RECORD_PATTERN = ",".join([f"({_FIELD})"] * len(schemas.MASTER))


def _field_value_sql(name: str) -> str:
    field = f"fields.{name}"
    text_sql = f"""nullif(CASE WHEN {field} LIKE '"%' THEN replace({field}[2:-2], '""', '"') ELSE {field} END, '')"""
    is_numeric = schemas.MASTER[name].dataType == schemas.LONG
    return (
        f"TRY_CAST(trunc(TRY_CAST({text_sql} AS DOUBLE)) AS BIGINT)"
        if is_numeric
        else text_sql
    )


FILE_RECORDS = f"""
WITH files AS (
    SELECT file_name,
           [line FOR line IN regexp_extract_all(content, '(?:{_FIELD},)*(?:{_UNCLOSED_QUOTE}|{_FIELD})(?:\\n|$)')
                 IF line NOT IN ('', chr(10))] AS lines
    FROM batch_files
), records AS (
    SELECT file_name, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS record_no,
           rtrim(unnest(lines), chr(10)) AS record
    FROM files
)
SELECT file_name, record_no, {", ".join(f"{_field_value_sql(name)} AS {name}" for name in schemas.MASTER.names)}
FROM (SELECT *, regexp_extract(record, '^{_MASTER_RECORD_PATTERN}$', {schemas.MASTER.names}) AS fields
      FROM records WHERE record_no > 0 AND regexp_full_match(record, '{_MASTER_RECORD_PATTERN}'))
"""


def list_text_sql(column: str) -> str:
    """Return a SQL expression that serializes a list column as a bracketed string."""
    escaped = r"replace(replace(replace(replace(item, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')"
    element = rf"""
    CASE WHEN item IS NULL THEN 'None'
         WHEN contains(item, '''') AND NOT contains(item, '"') THEN '"' || {escaped} || '"'
         ELSE '''' || replace({escaped}, '''', '\''') || '''' END
    """
    joined = f"coalesce(array_to_string([{element} FOR item IN {column}], ', '), '')"
    return f"CASE WHEN {column} IS NOT NULL THEN '[' || {joined} || ']' END"
