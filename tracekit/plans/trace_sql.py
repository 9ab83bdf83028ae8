"""Reference SQL for the trace jobs, written for DuckDB over the stored tables.

Each constant states, in plain SQL over views named after the tables, what the
matching job in ``trace_queries`` returns. The tests run both and compare. The
shared common table expressions below parse the raw lines the same way the
jobs do: split on every comma, check the field count, and accept a number only
when it is a decimal integer that fits a signed 64-bit long.
"""

# Parsed, valid task events (13 fields, short time, task index present, numeric keys).
VALID_EVENTS_CTE = """
ev_split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM task_event_lines
),
ev_checked AS (
  SELECT *,
    CASE
      WHEN len(f) <> 13 THEN 'field_count'
      WHEN length(f[1]) > 19 THEN 'oversized_time'
      WHEN f[4] = '' THEN 'empty_task_index'
      WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
        THEN 'bad_number'
    END AS reason
  FROM ev_split
),
events AS (
  SELECT file_name, line_no,
         TRY_CAST(f[1] AS BIGINT) AS event_time, TRY_CAST(f[3] AS BIGINT) AS job_id,
         TRY_CAST(f[4] AS BIGINT) AS task_index, f[5] AS machine_id, f[6] AS event_type,
         f[8] AS scheduling_class, f[9] AS priority, f[10] AS cpu_request,
         f[11] AS memory_request, f[12] AS disk_request, f[13] AS different_machines
  FROM ev_checked WHERE reason IS NULL
)"""

# Events in task order with their predecessor, and the runs they form.
RUNS_CTE = (
    VALID_EVENTS_CTE
    + """,
seq_events AS (
  SELECT *, row_number() OVER w AS seq, lag(event_time) OVER w AS prev_time,
         lag(event_type) OVER w AS prev_type
  FROM events
  WINDOW w AS (PARTITION BY job_id, task_index ORDER BY event_time, file_name, line_no)
),
runs AS (
  SELECT prev_time AS run_start, event_time AS run_end, job_id, task_index, machine_id,
         event_type AS end_event_type, scheduling_class, priority, cpu_request,
         memory_request, disk_request, different_machines
  FROM seq_events WHERE prev_type = '1' AND event_type IN ('2', '3', '4', '5', '6')
)"""
)

# Parsed, valid usage samples (20 fields, numeric period and task keys).
VALID_USAGE_CTE = """
us_split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM usage_sample_lines
),
us_checked AS (
  SELECT *,
    CASE
      WHEN len(f) <> 20 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
        THEN 'bad_number'
    END AS reason
  FROM us_split
),
usage AS (
  SELECT file_name, line_no,
         TRY_CAST(f[1] AS BIGINT) AS sample_start, TRY_CAST(f[2] AS BIGINT) AS sample_end,
         TRY_CAST(f[3] AS BIGINT) AS job_id, TRY_CAST(f[4] AS BIGINT) AS task_index,
         f[5] AS machine_id, f[6] AS cpu_rate, f[7] AS canonical_memory,
         f[8] AS assigned_memory, f[9] AS unmapped_page_cache, f[10] AS total_page_cache,
         f[11] AS max_memory, f[12] AS disk_io_time, f[13] AS local_disk_usage,
         f[14] AS max_cpu_rate, f[15] AS max_disk_io_time, f[16] AS cycles_per_instruction,
         f[17] AS memory_accesses_per_instruction, f[18] AS sample_portion,
         f[19] AS aggregation_type, f[20] AS sampled_cpu_usage
  FROM us_checked WHERE reason IS NULL
)"""

# Matches of non-excluded runs and samples, formatted as report records.
MATCHES_CTE = (
    RUNS_CTE
    + ","
    + VALID_USAGE_CTE
    + """,
kept_runs AS (SELECT * FROM runs WHERE job_id NOT IN (SELECT job_id FROM job_exclusions)),
kept_usage AS (SELECT * FROM usage WHERE job_id NOT IN (SELECT job_id FROM job_exclusions)),
matches AS (
  SELECT r.run_start, r.run_end, u.*,
         r.run_start BETWEEN u.sample_start AND u.sample_end AS start_in,
         r.run_end BETWEEN u.sample_start AND u.sample_end AS end_in,
         concat_ws('-', r.job_id, r.task_index, r.run_start, r.run_end) AS sort_key,
         concat_ws('-', u.job_id, u.task_index, u.sample_start, u.sample_end) AS key,
         concat_ws(',', u.cpu_rate, u.canonical_memory, u.assigned_memory,
                   u.unmapped_page_cache, u.total_page_cache, u.max_memory, u.disk_io_time,
                   u.local_disk_usage, u.max_cpu_rate, u.max_disk_io_time,
                   u.cycles_per_instruction, u.memory_accesses_per_instruction,
                   u.sample_portion, u.aggregation_type, u.sampled_cpu_usage) AS payload
  FROM kept_runs AS r JOIN kept_usage AS u
    ON r.job_id = u.job_id AND r.task_index = u.task_index
  WHERE r.run_start BETWEEN u.sample_start AND u.sample_end
     OR r.run_end BETWEEN u.sample_start AND u.sample_end
)"""
)

# The flagship report: matches numbered in run-key text order.
BOUNDARY_USAGE_REPORT_SQL = (
    "WITH"
    + MATCHES_CTE
    + """
SELECT row_number() OVER (ORDER BY sort_key, sample_start, key, payload) AS position,
       sort_key, key, payload
FROM matches"""
)

SCAN_TASK_EVENTS_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + """
SELECT file_name, line_no, f[1] AS event_time, f[2] AS missing_info, f[3] AS job_id,
       f[4] AS task_index, f[5] AS machine_id, f[6] AS event_type, f[7] AS user_name,
       f[8] AS scheduling_class, f[9] AS priority, f[10] AS cpu_request,
       f[11] AS memory_request, f[12] AS disk_request, f[13] AS different_machines
FROM ev_split WHERE len(f) = 13"""
)

SCAN_TASK_USAGE_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """
SELECT * FROM usage"""
)

QUARANTINE_EVENT_LINES_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + """
SELECT file_name, line_no, line, reason FROM ev_checked WHERE reason IS NOT NULL"""
)

QUARANTINE_USAGE_LINES_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """
SELECT file_name, line_no, line, reason FROM us_checked WHERE reason IS NOT NULL"""
)

VALIDATE_TRACE_FILES_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + ","
    + VALID_USAGE_CTE
    + """,
reasons AS (
  SELECT 'task_events' AS log, file_name, coalesce(reason, 'ok') AS reason FROM ev_checked
  UNION ALL
  SELECT 'task_usage' AS log, file_name, coalesce(reason, 'ok') AS reason FROM us_checked
)
SELECT log, reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM reasons GROUP BY log, reason"""
)

DROP_OVERSIZED_TIMES_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + """
SELECT file_name, line_no, f[1] AS event_time FROM ev_split
WHERE len(f) = 13 AND length(f[1]) <= 19"""
)

REQUIRE_TASK_INDEX_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + """
SELECT file_name, line_no, f[4] AS task_index FROM ev_split
WHERE len(f) = 13 AND f[4] <> ''"""
)

PROJECT_TASK_EVENTS_SQL = "WITH" + VALID_EVENTS_CTE + "\nSELECT * FROM events"

SEQUENCE_TASK_EVENTS_SQL = (
    "WITH"
    + RUNS_CTE
    + """
SELECT file_name, line_no, job_id, task_index, event_time, event_type, seq, prev_time, prev_type
FROM seq_events"""
)

EXTRACT_RUNS_SQL = "WITH" + RUNS_CTE + "\nSELECT * FROM runs"

TIED_TASK_EVENTS_SQL = (
    "WITH"
    + VALID_EVENTS_CTE
    + """
SELECT job_id, task_index, event_time, count(*) AS n_events,
       list(event_type ORDER BY file_name, line_no) AS event_types
FROM events GROUP BY job_id, task_index, event_time HAVING count(*) >= 2"""
)

UNTERMINATED_SCHEDULES_SQL = (
    "WITH"
    + RUNS_CTE
    + """,
last_events AS (
  SELECT *, count(*) OVER (PARTITION BY job_id, task_index) AS n_events,
         max(seq) OVER (PARTITION BY job_id, task_index) AS last_seq
  FROM seq_events
)
SELECT job_id, task_index, event_time AS scheduled_at, machine_id, n_events
FROM last_events WHERE seq = last_seq AND event_type = '1'"""
)

RUN_END_TYPE_COUNTS_SQL = (
    "WITH"
    + RUNS_CTE
    + """
SELECT end_event_type, count(*) AS n_runs,
       count(DISTINCT (job_id, task_index)) AS n_tasks, count(DISTINCT job_id) AS n_jobs,
       CAST(sum(CASE WHEN run_start = run_end THEN 1 ELSE 0 END) AS BIGINT) AS zero_length
FROM runs GROUP BY end_event_type"""
)

SORT_RUNS_BY_JOB_SQL = (
    "WITH"
    + RUNS_CTE
    + """,
lined AS (
  SELECT *, '(' || CAST(job_id AS VARCHAR) || ',' ||
         concat_ws(',', run_start, run_end, job_id, task_index, machine_id, end_event_type,
                   scheduling_class, priority, cpu_request, memory_request, disk_request,
                   different_machines) || ')' AS line
  FROM runs
)
SELECT row_number() OVER (ORDER BY job_id, task_index, run_start, run_end, line) AS position,
       job_id, task_index, run_start, run_end
FROM lined"""
)

DISTINCT_JOBS_SQL = (
    "WITH" + RUNS_CTE + "\nSELECT job_id, count(*) AS n_runs FROM runs GROUP BY job_id"
)

EXCLUDE_JOBS_RUNS_SQL = (
    "WITH"
    + RUNS_CTE
    + """
SELECT job_id, task_index, run_start, run_end FROM runs
WHERE job_id NOT IN (SELECT job_id FROM job_exclusions)"""
)

EXCLUDE_JOBS_USAGE_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """
SELECT file_name, line_no, job_id, task_index, sample_start, sample_end FROM usage
WHERE job_id NOT IN (SELECT job_id FROM job_exclusions)"""
)

JOIN_RUNS_USAGE_SQL = (
    "WITH"
    + RUNS_CTE
    + ","
    + VALID_USAGE_CTE
    + """
SELECT r.job_id, r.task_index, r.run_start, r.run_end, u.file_name, u.line_no,
       u.sample_start, u.sample_end
FROM runs AS r JOIN usage AS u ON r.job_id = u.job_id AND r.task_index = u.task_index"""
)

MATCH_BOUNDARY_SAMPLES_SQL = (
    "WITH"
    + RUNS_CTE
    + ","
    + VALID_USAGE_CTE
    + """
SELECT r.job_id, r.task_index, r.run_start, r.run_end, u.file_name, u.line_no,
       u.sample_start, u.sample_end,
       r.run_start BETWEEN u.sample_start AND u.sample_end AS start_in,
       r.run_end BETWEEN u.sample_start AND u.sample_end AS end_in
FROM runs AS r JOIN usage AS u ON r.job_id = u.job_id AND r.task_index = u.task_index
WHERE r.run_start BETWEEN u.sample_start AND u.sample_end
   OR r.run_end BETWEEN u.sample_start AND u.sample_end"""
)

FORMAT_USAGE_RECORDS_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """
SELECT file_name, line_no,
       concat_ws('-', job_id, task_index, sample_start, sample_end) AS key,
       concat_ws(',', cpu_rate, canonical_memory, assigned_memory, unmapped_page_cache,
                 total_page_cache, max_memory, disk_io_time, local_disk_usage, max_cpu_rate,
                 max_disk_io_time, cycles_per_instruction, memory_accesses_per_instruction,
                 sample_portion, aggregation_type, sampled_cpu_usage) AS payload
FROM usage"""
)

SORT_BY_RUN_KEY_SQL = (
    "WITH"
    + MATCHES_CTE
    + """
SELECT row_number() OVER (ORDER BY sort_key, sample_start, sample_end, payload) AS position,
       sort_key, sample_start, sample_end
FROM matches"""
)

BOUNDARY_USAGE_BY_ENDPOINT_SQL = (
    "WITH"
    + MATCHES_CTE
    + """
SELECT job_id, task_index, run_start, run_end, sample_start, sample_end, machine_id,
       CASE WHEN start_in AND end_in THEN 'both' WHEN start_in THEN 'start' ELSE 'end' END
         AS endpoint,
       TRY_CAST(trim(cpu_rate) AS DOUBLE) AS cpu_rate,
       TRY_CAST(trim(canonical_memory) AS DOUBLE) AS canonical_memory
FROM matches"""
)

# Runs per distinct non-excluded run, with the samples covering each endpoint.
PER_RUN_CTE = (
    RUNS_CTE
    + ","
    + VALID_USAGE_CTE
    + """,
distinct_runs AS (
  SELECT job_id, task_index, run_start, run_end, count(*) AS n_runs FROM runs
  WHERE job_id NOT IN (SELECT job_id FROM job_exclusions)
  GROUP BY job_id, task_index, run_start, run_end
),
per_run AS (
  SELECT r.job_id, r.task_index, r.run_start, r.run_end, r.n_runs,
    (SELECT count(*) FROM usage AS u WHERE u.job_id = r.job_id AND u.task_index = r.task_index
       AND r.run_start BETWEEN u.sample_start AND u.sample_end) AS n_start,
    (SELECT count(*) FROM usage AS u WHERE u.job_id = r.job_id AND u.task_index = r.task_index
       AND r.run_end BETWEEN u.sample_start AND u.sample_end) AS n_end
  FROM distinct_runs AS r
)"""
)

BOUNDARY_MATCHES_PER_RUN_SQL = "WITH" + PER_RUN_CTE + "\nSELECT * FROM per_run"

RUNS_WITHOUT_BOUNDARY_USAGE_SQL = (
    "WITH"
    + PER_RUN_CTE
    + """
SELECT job_id, task_index, run_start, run_end,
       EXISTS (SELECT 1 FROM usage AS u
               WHERE u.job_id = p.job_id AND u.task_index = p.task_index) AS has_samples
FROM per_run AS p WHERE n_start = 0 AND n_end = 0"""
)

EXCLUDED_JOB_IMPACT_SQL = (
    "WITH"
    + RUNS_CTE
    + ","
    + VALID_USAGE_CTE
    + """
SELECT x.job_id,
  (SELECT count(*) FROM runs AS r WHERE r.job_id = x.job_id) AS n_runs,
  (SELECT count(*) FROM usage AS u WHERE u.job_id = x.job_id) AS n_samples,
  (SELECT count(DISTINCT task_index) FROM usage AS u WHERE u.job_id = x.job_id) AS n_tasks
FROM job_exclusions AS x"""
)

TOP_USAGE_JOBS_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """,
per_job AS (
  SELECT job_id, count(*) AS n_lines, count(DISTINCT task_index) AS n_tasks
  FROM usage GROUP BY job_id
)
SELECT rank, job_id, n_lines, n_tasks, share FROM (
  SELECT row_number() OVER (ORDER BY n_lines DESC, job_id) AS rank, job_id, n_lines, n_tasks,
         n_lines / (SELECT sum(n_lines) FROM per_job) AS share
  FROM per_job
) WHERE rank <= 10"""
)

USAGE_SAMPLE_GAPS_SQL = (
    "WITH"
    + VALID_USAGE_CTE
    + """,
ordered AS (
  SELECT job_id, task_index, sample_start,
         max(sample_end) OVER (PARTITION BY job_id, task_index ORDER BY sample_start, sample_end
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM usage
)
SELECT job_id, task_index, covered AS gap_start, sample_start AS gap_end,
       sample_start - covered AS gap_length
FROM ordered WHERE sample_start > covered"""
)

MACHINE_RUN_LOAD_SQL = (
    "WITH"
    + RUNS_CTE
    + """
, span AS (
  SELECT max(t) AS latest FROM (SELECT run_start AS t FROM runs UNION ALL SELECT run_end FROM runs)
  WHERE t < 9223372036854775807
), hours AS (
  SELECT machine_id,
         unnest(range(greatest(run_start, 0) // 3600000000, least(run_end, latest) // 3600000000 + 1)) AS k
  FROM runs, span WHERE run_end >= 0 AND run_start <= latest
)
SELECT machine_id, k * 3600000000 AS window_start, (k + 1) * 3600000000 AS window_end,
       count(*) AS n_runs
FROM hours GROUP BY machine_id, k"""
)
