"""DuckDB SQL equivalents of the queries in :mod:`.files`."""

import string

from lakeweir.orders import shared_sql as q

_HEADERS = f"""
SELECT file_id, string_split(header, chr(9)) AS written,
    string_split(translate(header, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), chr(9))
        AS names
FROM (
    SELECT file_id, regexp_replace(body, '^' || chr(65279), '') AS header
    FROM ({q.SPLIT_LINES}) WHERE line_no = 1)"""

LIST_LANDING_FILES = r"""
SELECT file_id, regexp_replace(file_path, '^s3:', 's3a:') AS read_path, size_bytes, modified_at
FROM landing_files
WHERE regexp_matches(file_path, '^s3a?://landing\.example/raw/')
    AND NOT regexp_matches(file_path, '/[_.][^/]*$')"""

_VALUES_BY_NAME = ", ".join(
    q.parse_field(f"f[list_position(names, '{name}')]", name) + f" AS {name}"
    for name in [*q.FIELDS, "couponcode"]
)
CSV_READ_BY_HEADER = f"""
SELECT file_id, line_no, {_VALUES_BY_NAME}
FROM ({q.RECORD_LINES}) JOIN ({_HEADERS}) USING (file_id)"""

CSV_HEADER_DRIFT = f"""
SELECT file_id, column_name,
    CASE WHEN actual_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'added'
        ELSE 'moved' END AS finding,
    expected_no, actual_no
FROM (
    SELECT DISTINCT file_id, column_name, list_position({q.FIELDS}, column_name) AS expected_no,
        list_position(names, column_name) AS actual_no
    FROM (SELECT *, unnest(names || {q.FIELDS}) AS column_name FROM ({_HEADERS})))
WHERE expected_no IS DISTINCT FROM actual_no"""

CSV_INFER_SCHEMA = f"""
WITH header_fields AS (
    SELECT file_id, generate_subscripts(written, 1)::INTEGER AS column_no,
        unnest(written) AS column_name
    FROM ({_HEADERS})),
cells AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(f, 1) AS column_no, unnest(f) AS cell
        FROM ({q.RECORD_LINES}))
    WHERE cell <> '')
SELECT file_id, header_fields.column_no, column_name, count(cell) AS filled_values,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({q.parse_as_type("cell", "INTEGER")}) THEN 'int'
        WHEN count({q.parse_as_type("cell", "BIGINT")}) THEN 'bigint'
        WHEN count({q.parse_as_type("cell", "DOUBLE")}) THEN 'double'
        WHEN count({q.parse_as_type("cell", "DATE")}) THEN 'date'
        WHEN count({q.parse_as_type("cell", "DATE")}) + count({q.parse_as_type("cell", "TIMESTAMP")})
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM header_fields LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, header_fields.column_no, column_name"""

_FIRST_INVALID_POSITION = " ".join(
    f"WHEN {q.parse_field(f'f[{position}]', name)} IS NULL THEN {position}"
    for position, name in enumerate(q.FIELDS[1:], start=2)
)
CSV_REJECTED_LINES = f"""
SELECT file_id, line_no,
    CASE WHEN bad = 0 THEN 'field_count' WHEN f[bad] = '' THEN 'empty' ELSE 'format' END AS reason,
    {q.FIELDS}[bad] AS column_name, line_text
FROM (
    SELECT *, CASE WHEN len(f) <> {len(q.FIELDS)} THEN 0 {_FIRST_INVALID_POSITION} END AS bad
    FROM ({q.RECORD_LINES}))
WHERE bad IS NOT NULL"""

_REQUIRED_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in q.FIELDS[1:])
QUARANTINE_RECOVERY = f"""
SELECT * EXCLUDE (couponcode) FROM ({CSV_READ_BY_HEADER})
SEMI JOIN ({CSV_REJECTED_LINES}) USING (file_id, line_no)
SEMI JOIN (
    SELECT file_id, line_no FROM ({q.RECORD_LINES}) JOIN ({_HEADERS}) USING (file_id)
    WHERE len(f) = len(names)) USING (file_id, line_no)
WHERE {_REQUIRED_NOT_NULL}"""

CSV_OPTIONS_ROUND_TRIP = q.CHANGES

MISSED_FILES_AUDIT = """
WITH runs AS (
    SELECT run_id, listed_at,
        (SELECT max(committed_at) FROM job_runs WHERE committed_at < run.listed_at) AS checkpoint_at
    FROM job_runs run WHERE committed_at IS NOT NULL)
SELECT file_id, file_path,
    first(run_id ORDER BY listed_at, run_id) AS run_id,
    first(checkpoint_at ORDER BY listed_at, run_id) AS checkpoint_at,
    lost_records
FROM landing_files
JOIN (SELECT file_id, count(*) AS lost_records FROM order_changes GROUP BY file_id) USING (file_id)
JOIN runs ON landed_at <= listed_at
GROUP BY file_id, file_path, lost_records
HAVING NOT bool_or(runs.checkpoint_at IS NULL OR modified_at > runs.checkpoint_at)"""

REDELIVERED_FILES = """
SELECT file_id, file_path,
    first(file_id) OVER (PARTITION BY content ORDER BY modified_at, file_id) AS original_file_id,
    len(content) AS line_count
FROM landing_files
JOIN (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM order_csv_lines GROUP BY 1)
    USING (file_id)
WHERE len(content) > 1
QUALIFY original_file_id <> file_id"""
