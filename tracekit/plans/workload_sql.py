"""Reference SQL for the workload jobs, written for DuckDB over the stored tables."""

from .trace_sql import RUNS_CTE, VALID_EVENTS_CTE, VALID_USAGE_CTE


def number(text: str) -> str:
    """The decimal number in a text column, else null."""
    return f"CASE WHEN regexp_full_match({text}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {text}::DOUBLE END"


# Usage samples once per different line text.
DISTINCT_USAGE_CTE = VALID_USAGE_CTE + """,
once AS (SELECT DISTINCT u.* EXCLUDE (file_name, line_no) FROM usage AS u)"""

# Every run with the samples of its task that share time with it.
RUN_USAGE_VS_REQUEST_SQL = f"""WITH{RUNS_CTE},{DISTINCT_USAGE_CTE},
numbered AS (SELECT *, row_number() OVER () AS run_no FROM runs),
pairs AS (
  SELECT r.run_no, least(r.run_end, s.sample_end) - greatest(r.run_start, s.sample_start) AS shared,
         {number('s.cpu_rate')} AS cpu, {number('s.max_memory')} AS memory
  FROM numbered AS r JOIN once AS s USING (job_id, task_index)
  WHERE greatest(r.run_start, s.sample_start) < least(r.run_end, s.sample_end)
),
used AS (
  SELECT run_no, count(*) AS n_samples, max(memory) AS peak_memory,
         sum(cpu * shared) / sum(shared) FILTER (cpu IS NOT NULL) AS mean_cpu
  FROM pairs GROUP BY run_no
)
SELECT job_id, task_index, run_start, run_end, coalesce(n_samples, 0) AS n_samples,
       {number('cpu_request')} AS cpu_request, mean_cpu, {number('memory_request')} AS memory_request, peak_memory
FROM numbered LEFT JOIN used USING (run_no)"""

# Runs open at each run's start, and the first start with the most of them.
PEAK_OPEN_RUNS_BY_JOB_SQL = f"""WITH{RUNS_CTE},
open_runs AS (SELECT job_id, run_start, run_end FROM runs WHERE run_start < run_end),
starts AS (SELECT DISTINCT job_id, run_start AS moment FROM open_runs),
counted AS (
  SELECT s.job_id, s.moment, count(*) AS n FROM starts AS s JOIN open_runs AS r
    ON r.job_id = s.job_id AND r.run_start <= s.moment AND s.moment < r.run_end
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY n DESC, moment) AS place FROM counted)
SELECT j.job_id, coalesce(n, 0) AS peak_runs, moment AS peak_at
FROM (SELECT DISTINCT job_id FROM runs) AS j LEFT JOIN ranked ON ranked.job_id = j.job_id AND place = 1"""

# Events of a task without updates while pending, paired with their predecessor.
SCHEDULING_WAIT_BY_PRIORITY_SQL = f"""WITH{VALID_EVENTS_CTE},
paired AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(event_type) OVER w AS prev_type
  FROM events WHERE event_type <> '7'
  WINDOW w AS (PARTITION BY job_id, task_index ORDER BY event_time, file_name, line_no)
),
waits AS (
  SELECT priority, event_time - prev_time AS wait FROM paired
  WHERE event_type = '1' AND prev_type = '0'
    AND event_time NOT IN (0, 9223372036854775807) AND prev_time NOT IN (0, 9223372036854775807)
)
SELECT priority, count(*) AS n_waits,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_wait,
       list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_wait,
       max(wait) AS longest_wait
FROM waits GROUP BY priority"""

# The sample on the run's side of each endpoint, and what changed between them.
BOUNDARY_USAGE_DELTAS_SQL = f"""WITH{RUNS_CTE},{VALID_USAGE_CTE},
kept AS (
  SELECT job_id, task_index, run_start, run_end, count(*) AS n_runs FROM runs
  WHERE job_id NOT IN (SELECT job_id FROM job_exclusions) GROUP BY ALL
),
at_start AS (
  SELECT DISTINCT ON (job_id, task_index, run_start, run_end) job_id, task_index, run_start, run_end, cpu_rate, canonical_memory
  FROM kept JOIN usage USING (job_id, task_index) WHERE run_start BETWEEN sample_start AND sample_end
  ORDER BY job_id, task_index, run_start, run_end, sample_start DESC, file_name, line_no
),
at_end AS (
  SELECT DISTINCT ON (job_id, task_index, run_start, run_end) job_id, task_index, run_start, run_end, cpu_rate, canonical_memory
  FROM kept JOIN usage USING (job_id, task_index) WHERE run_end BETWEEN sample_start AND sample_end
  ORDER BY job_id, task_index, run_start, run_end, sample_end, file_name, line_no
),
read AS (
  SELECT k.*, {number('s.cpu_rate')} AS start_cpu, {number('e.cpu_rate')} AS end_cpu,
         {number('s.canonical_memory')} AS start_memory, {number('e.canonical_memory')} AS end_memory
  FROM kept AS k LEFT JOIN at_start AS s USING (job_id, task_index, run_start, run_end)
                 LEFT JOIN at_end AS e USING (job_id, task_index, run_start, run_end)
)
SELECT job_id, task_index, run_start, run_end, n_runs, start_cpu, end_cpu, end_cpu - start_cpu AS cpu_change,
       start_memory, end_memory, end_memory - start_memory AS memory_change
FROM read"""

# Sums over the samples that start in each hour, per machine.
MACHINE_USAGE_BY_HOUR_SQL = f"""WITH{DISTINCT_USAGE_CTE},
read AS (
  SELECT machine_id, CAST(floor(sample_start / 3600000000) AS BIGINT) AS hour, job_id, task_index,
         (sample_end - sample_start) / 3600000000 AS share,
         {number('cpu_rate')} AS cpu, {number('canonical_memory')} AS memory
  FROM once WHERE sample_end > sample_start
)
SELECT machine_id, hour, count(DISTINCT (job_id, task_index)) AS n_tasks,
       coalesce(sum(cpu * share), 0) AS cpu_used, coalesce(sum(memory * share), 0) AS memory_used
FROM read GROUP BY machine_id, hour"""

# Attempts, and the CPU time that the samples of their task share with them.
LOST_WORK_BY_JOB_SQL = f"""WITH{VALID_EVENTS_CTE},{DISTINCT_USAGE_CTE},
paired AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(event_type) OVER w AS prev_type
  FROM events WHERE event_type NOT IN ('7', '8')
  WINDOW w AS (PARTITION BY job_id, task_index ORDER BY event_time, file_name, line_no)
),
attempts AS (
  SELECT job_id, task_index, prev_time AS began, event_time AS ended, event_type <> '4' AS lost,
         row_number() OVER () AS attempt
  FROM paired WHERE event_type IN ('2', '3', '4', '5', '6') AND prev_type = '1'
    AND event_time NOT IN (0, 9223372036854775807) AND prev_time NOT IN (0, 9223372036854775807)
),
used AS (
  SELECT attempt, sum({number('cpu_rate')} * (least(ended, sample_end) - greatest(began, sample_start))) / 3600000000 AS hours
  FROM attempts JOIN once USING (job_id, task_index)
  WHERE greatest(began, sample_start) < least(ended, sample_end) GROUP BY attempt
)
SELECT job_id, count(*) AS n_attempts, count(*) FILTER (lost) AS n_unfinished,
       coalesce(sum(hours), 0) AS cpu_hours, coalesce(sum(hours) FILTER (lost), 0) AS unfinished_cpu_hours
FROM attempts LEFT JOIN used USING (attempt) GROUP BY job_id"""


# Every more important schedule of another task on the machine before an eviction; the latest one is kept.
FIND_EVICTION_CAUSES_SQL = f"""WITH{VALID_EVENTS_CTE},
known AS (
  SELECT * REPLACE (TRY_CAST(priority AS BIGINT) AS priority) FROM events
  WHERE regexp_full_match(priority, '-?[0-9]+') AND TRY_CAST(priority AS BIGINT) IS NOT NULL
    AND event_time NOT IN (0, 9223372036854775807)
),
evictions AS (
  SELECT DISTINCT job_id, task_index, machine_id, event_time AS evicted_at, priority FROM known WHERE event_type = '2'
)
SELECT DISTINCT ON (e.job_id, e.task_index, e.machine_id, e.evicted_at, e.priority)
       e.*, s.job_id AS by_job_id, s.task_index AS by_task_index, s.priority AS by_priority, s.event_time AS scheduled_at
FROM evictions AS e LEFT JOIN known AS s
  ON s.event_type = '1' AND s.machine_id = e.machine_id AND s.machine_id <> '' AND s.priority > e.priority
 AND s.event_time <= e.evicted_at AND (s.job_id <> e.job_id OR s.task_index <> e.task_index)
ORDER BY e.job_id, e.task_index, e.machine_id, e.evicted_at, e.priority,
         s.event_time DESC, s.priority DESC, s.job_id, s.task_index"""

# All pairs of samples of different tasks that share time on a machine.
SLOWDOWN_BY_NEIGHBOURS_SQL = f"""WITH{DISTINCT_USAGE_CTE},
samples AS (
  SELECT row_number() OVER () AS id, job_id, task_index, machine_id, sample_start, sample_end,
         {number('cpu_rate')} AS cpu, {number('cycles_per_instruction')} AS cpi
  FROM once WHERE sample_end > sample_start AND machine_id <> ''
),
loads AS (
  SELECT a.id, sum(b.cpu * (least(a.sample_end, b.sample_end) - greatest(a.sample_start, b.sample_start))
                   / (a.sample_end - a.sample_start)) AS load
  FROM samples AS a JOIN samples AS b USING (machine_id)
  WHERE (a.job_id <> b.job_id OR a.task_index <> b.task_index)
    AND greatest(a.sample_start, b.sample_start) < least(a.sample_end, b.sample_end)
  GROUP BY a.id
),
measured AS (SELECT job_id, cpi, coalesce(load, 0) AS load FROM samples LEFT JOIN loads USING (id) WHERE cpi IS NOT NULL)
SELECT job_id, count(*) AS n_samples, avg(cpi) AS mean_cpi, avg(load) AS mean_load,
       CASE WHEN min(cpi) < max(cpi) AND min(load) < max(load) THEN corr(cpi, load) END AS correlation
FROM measured GROUP BY job_id"""
