"""DuckDB reference SQL for the queries in :mod:`.registry`."""

from lakeweir.orders import shared_sql as q

_JOBS = """
SELECT *, lower(spec ->> '$.input_config.type') AS source_type,
    spec ->> '$.input_config.path' AS path,
    (spec ->> '$.input_config.mode') IS NOT DISTINCT FROM 'full' AS is_full,
    checkpoint_json IS NOT NULL AND json_type(stored) IS DISTINCT FROM 'OBJECT' AS is_damaged
FROM (
    SELECT *, TRY_CAST(spec_json AS JSON) AS spec, TRY_CAST(checkpoint_json AS JSON) AS stored
    FROM job_specs)"""

JOB_SPEC_VALIDATION = f"""
WITH jobs AS (
    SELECT *, coalesce(spec ->> '$.output_config.mode', 'append') AS mode FROM ({_JOBS})),
checked AS (
    SELECT *,
        CASE
            WHEN json_type(spec) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN coalesce(source_type, '') NOT IN ('csv', 'parquet', 'table') THEN 'source_type'
            WHEN source_type <> 'table' AND (coalesce(path, '') = ''
                OR (contains(path, '://') AND NOT regexp_matches(path, '^(s3a?|file)://')))
                THEN 'path'
            WHEN mode NOT IN ('append', 'overwrite', 'merge') THEN 'write_mode'
            WHEN mode = 'merge' AND coalesce(spec ->> '$.output_config.merge_query', '') = ''
                THEN 'merge_query'
        END AS problem,
        problem IS NULL AS is_valid,
        is_valid AND json_type(spec, '$.output_config') = 'OBJECT' AS writes
    FROM jobs)
SELECT job_name, problem,
    if(is_valid, source_type, NULL) AS source_type,
    if(is_valid, is_full, NULL) AS full_refresh,
    if(is_valid, coalesce(json_extract(spec, '$.input_config.commit_checkpoint')::VARCHAR, 'null')
        IN ('null', 'true'), NULL) AS commits,
    if(writes, mode, NULL) AS write_mode,
    if(writes, if(upper(spec ->> '$.output_config.table_type') = 'MOR', 'MOR', 'COW'), NULL)
        AS table_type,
    if(writes, coalesce(spec ->> '$.output_config.compression', 'zstd'), NULL) AS compression
FROM checked"""

PENDING_FILES_PER_JOB = f"""
SELECT job_name, file_id,
    if((spec ->> '$.input_config.protocol') = 's3a',
        regexp_replace(file_path, '^s3://', 's3a://'), file_path) AS read_path
FROM ({_JOBS}) JOIN landing_files ON starts_with(
    regexp_replace(file_path, '^s3a://', 's3://'), regexp_replace(path, '^s3a://', 's3://'))
WHERE source_type IN ('csv', 'parquet') AND path <> ''
    AND NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
    AND (is_full OR (NOT is_damaged AND epoch_us(modified_at) / 1e6 > if(
        json_type(stored, '$.last_processed_time') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        TRY_CAST(stored ->> '$.last_processed_time' AS DOUBLE), 0)))"""

PENDING_SNAPSHOTS_PER_JOB = f"""
WITH jobs AS (
    SELECT *, stored ->> '$.last_processed_snapshot' AS last_text,
        TRY_CAST(last_text AS BIGINT) AS last_id
    FROM ({_JOBS}) WHERE source_type = 'table'),
already_read AS MATERIALIZED ({q.ancestors("SELECT DISTINCT last_id AS snapshot_id FROM jobs")}),
appended AS MATERIALIZED (
    SELECT added_in, count(*) AS n FROM ({q.appended_between(q.DAWN, q.END)}) GROUP BY added_in),
decided AS (
    SELECT job_name, last_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM bronze_history) THEN 'none'
        WHEN is_full THEN 'full'
        WHEN is_damaged THEN 'error'
        WHEN last_text IS NULL THEN 'full'
        WHEN last_id = ({q.snapshot_at(q.END)}) THEN 'none'
        WHEN last_id IN ({q.lineage_at(q.END)}) THEN 'incremental'
        ELSE 'error'
    END AS next_read
    FROM jobs)
SELECT job_name, next_read, CASE next_read
    WHEN 'none' THEN 0
    WHEN 'full' THEN (SELECT count(*) FROM ({q.visible_at(q.END)}))
    WHEN 'incremental' THEN (
        SELECT coalesce(sum(n), 0)::BIGINT FROM appended
        WHERE added_in NOT IN (SELECT member FROM already_read WHERE origin = last_id))
END AS rows_to_read
FROM decided"""

AVRO_SCHEMA_MAPPING = """
WITH fields AS (
    SELECT schema_name, generate_subscripts(entries, 1)::INTEGER AS field_no,
        unnest(entries) AS field
    FROM (
        SELECT schema_name, json_extract(TRY_CAST(schema_json AS JSON), '$.fields[*]') AS entries
        FROM schema_files)),
declared AS (
    SELECT *, json_type(field, '$.type') AS kind, json_extract(field, '$.type[*]') AS members,
        list_filter(members, lambda member: member::VARCHAR <> '"null"') AS others,
        if(kind = 'ARRAY', others[1], json_extract(field, '$.type')) AS chosen
    FROM fields)
SELECT schema_name, field_no, field ->> '$.name' AS field_name,
    CASE
        WHEN json_type(chosen) = 'VARCHAR' THEN CASE
            WHEN (chosen ->> '$') IN ('int', 'float', 'double', 'boolean', 'date')
                THEN chosen ->> '$'
            WHEN (chosen ->> '$') = 'long' THEN 'bigint'
            WHEN (chosen ->> '$') = 'timestamp-micros' THEN 'timestamp'
            ELSE 'string' END
        WHEN (chosen ->> '$.logicalType') = 'date' THEN 'date'
        WHEN (chosen ->> '$.logicalType') = 'timestamp-micros' THEN 'timestamp'
        ELSE 'unsupported'
    END AS column_type,
    coalesce(kind = 'OBJECT' OR len(others) < len(members), false) AS nullable
FROM declared
UNION ALL
SELECT schema_name, 0, NULL, 'invalid', NULL
FROM schema_files ANTI JOIN fields USING (schema_name)"""
