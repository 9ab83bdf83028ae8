"""Reference SQL for the export jobs, written for DuckDB over the stored tables.

Jobs that write return their output read back; the SQL states what that
output must hold.
"""

from .trace_sql import MATCHES_CTE, RUNS_CTE, VALID_USAGE_CTE

# Runs with their text line and their 12-column record.
RECORDS_CTE = (
    RUNS_CTE
    + """,
records AS (
  SELECT *,
    concat_ws(',', run_start, run_end, job_id, task_index, machine_id, end_event_type,
              scheduling_class, priority, cpu_request, memory_request, disk_request,
              different_machines) AS record
  FROM runs
),
lined AS (SELECT *, '(' || CAST(job_id AS VARCHAR) || ',' || record || ')' AS line FROM records)"""
)

# Exported ids from the listing, and the distinct records of pending jobs.
PENDING_CTE = (
    RECORDS_CTE
    + """,
listed AS (
  SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM export_listing
),
exported AS (
  SELECT DISTINCT TRY_CAST(substr(name, 5) AS BIGINT) AS job_id FROM listed
  WHERE regexp_full_match(name, 'job_[0-9]+') AND TRY_CAST(substr(name, 5) AS BIGINT) IS NOT NULL
),
pending_records AS (
  SELECT DISTINCT job_id, run_start, record FROM records
  WHERE job_id NOT IN (SELECT job_id FROM exported)
)"""
)

REPORT_CTE = (
    MATCHES_CTE
    + """,
report AS (
  SELECT row_number() OVER (ORDER BY sort_key, sample_start, key, payload) AS position,
         sort_key, key, payload
  FROM matches
)"""
)

EVENTS_TO_RUNS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT row_number() OVER (ORDER BY job_id, run_start, line) AS position,
       run_start, run_end, job_id, task_index, machine_id, end_event_type, scheduling_class,
       priority, cpu_request, memory_request, disk_request, different_machines, line
FROM lined"""
)

WRITE_RUN_INTERVALS_SQL = "WITH" + RECORDS_CTE + "\nSELECT line FROM lined"

SCAN_RUN_INTERVALS_SQL = "WITH" + RUNS_CTE + "\nSELECT * FROM runs"

BOUNDARY_USAGE_EXPORT_SQL = (
    "WITH" + REPORT_CTE + "\nSELECT position, key || '|' || payload AS line FROM report"
)

SCAN_KEYED_LINES_SQL = "WITH" + REPORT_CTE + "\nSELECT position, key, payload FROM report"

WRITE_KEYED_LINES_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """
SELECT row_number() OVER (ORDER BY file_name, line_no) AS position,
       concat_ws('-', job_id, task_index, sample_start, sample_end) || '|' ||
       concat_ws(',', cpu_rate, canonical_memory, assigned_memory, unmapped_page_cache,
                 total_page_cache, max_memory, disk_io_time, local_disk_usage, max_cpu_rate,
                 max_disk_io_time, cycles_per_instruction, memory_accesses_per_instruction,
                 sample_portion, aggregation_type, sampled_cpu_usage) AS line
FROM usage"""
)

COUNT_KEYS_SQL = (
    "WITH"
    + REPORT_CTE
    + """
SELECT count(*) AS n_lines, count(DISTINCT key) AS n_keys,
       count(DISTINCT split_part(key, '-', 1)) AS n_jobs
FROM report"""
)

SPLIT_REPORT_BY_KEY_SQL = (
    "WITH"
    + REPORT_CTE
    + """
SELECT key, row_number() OVER (PARTITION BY key ORDER BY position) AS position, payload
FROM report"""
)

SPLIT_BY_KEY_SQL = (
    "WITH"
    + REPORT_CTE
    + """
SELECT split_part(key, '-', 1) AS job,
       row_number() OVER (PARTITION BY split_part(key, '-', 1) ORDER BY position) AS position,
       payload
FROM report"""
)

SCAN_MANIFEST_SQL = "WITH" + PENDING_CTE + "\nSELECT job_id FROM exported"

PENDING_JOBS_SQL = (
    "WITH"
    + PENDING_CTE
    + "\nSELECT DISTINCT job_id FROM runs WHERE job_id NOT IN (SELECT job_id FROM exported)"
)

DISTINCT_JOB_RECORDS_SQL = (
    "WITH"
    + RECORDS_CTE
    + "\nSELECT job_id, record, count(*) AS n FROM records GROUP BY job_id, record"
)

BUNDLE_RUNS_BY_JOB_SQL = (
    "WITH"
    + RECORDS_CTE
    + """,
bundles AS (
  SELECT job_id, count(*) AS n_records,
         string_agg(record, chr(10) ORDER BY run_start, record) AS bundle
  FROM records GROUP BY job_id
)
SELECT job_id, n_records, bundle, CAST(job_id AS VARCHAR) || '|' || bundle AS line FROM bundles"""
)

PENDING_EXPORT_SIZES_SQL = (
    "WITH"
    + PENDING_CTE
    + """
SELECT job_id, count(*) AS n_records, CAST(sum(strlen(record) + 1) AS BIGINT) AS n_bytes
FROM pending_records GROUP BY job_id"""
)

EXPORT_PENDING_JOBS_SQL = (
    "WITH"
    + PENDING_CTE
    + """
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY run_start, record) AS position,
       record
FROM pending_records"""
)

REFRESH_EXPORT_LISTING_SQL = (
    "WITH"
    + PENDING_CTE
    + """,
ids AS (SELECT job_id FROM exported UNION SELECT job_id FROM pending_records)
SELECT job_id, 'job_' || CAST(job_id AS VARCHAR) AS name FROM ids"""
)

EXPORT_JOBS_IN_BATCHES_SQL = (
    "WITH"
    + PENDING_CTE
    + """,
sizes AS (SELECT job_id, count(*) AS n_records FROM pending_records GROUP BY job_id)
SELECT job_id, CAST(ceil(row_number() OVER (ORDER BY job_id) / 1000.0) AS BIGINT) AS batch,
       n_records
FROM sizes"""
)

EXPORT_LISTING_AUDIT_SQL = (
    "WITH"
    + RUNS_CTE
    + """,
named AS (
  SELECT name, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS trimmed FROM export_listing
),
parsed AS (
  SELECT name, trimmed,
         CASE WHEN regexp_full_match(trimmed, 'job_[0-9]+')
              THEN TRY_CAST(substr(trimmed, 5) AS BIGINT) END AS job_id
  FROM named
),
per_trimmed AS (SELECT trimmed, count(*) AS n FROM parsed GROUP BY trimmed),
names AS (SELECT DISTINCT name, trimmed, job_id FROM parsed),
audited AS (
  SELECT s.name, s.job_id, t.n,
         CASE WHEN s.job_id IS NULL THEN 'invalid_name'
              WHEN t.n > 1 THEN 'repeated'
              WHEN s.job_id NOT IN (SELECT job_id FROM runs) THEN 'no_runs' END AS issue
  FROM names AS s JOIN per_trimmed AS t USING (trimmed)
)
SELECT name, job_id, n, issue FROM audited WHERE issue IS NOT NULL"""
)
