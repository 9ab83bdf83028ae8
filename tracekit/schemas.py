"""Column layouts and event codes of the trace tables.

Positions follow the published trace format: 13 fields per task event and 20
per usage sample, all comma separated, with no header and no quoting.
"""

# Task-event fields, in file order.
TASK_EVENT_FIELDS = [
    "event_time",
    "missing_info",
    "job_id",
    "task_index",
    "machine_id",
    "event_type",
    "user_name",
    "scheduling_class",
    "priority",
    "cpu_request",
    "memory_request",
    "disk_request",
    "different_machines",
]

# Usage-sample fields, in file order.
TASK_USAGE_FIELDS = [
    "sample_start",
    "sample_end",
    "job_id",
    "task_index",
    "machine_id",
    "cpu_rate",
    "canonical_memory",
    "assigned_memory",
    "unmapped_page_cache",
    "total_page_cache",
    "max_memory",
    "disk_io_time",
    "local_disk_usage",
    "max_cpu_rate",
    "max_disk_io_time",
    "cycles_per_instruction",
    "memory_accesses_per_instruction",
    "sample_portion",
    "aggregation_type",
    "sampled_cpu_usage",
]

# The 15 metric columns of a usage sample (fields 5-19).
USAGE_METRICS = TASK_USAGE_FIELDS[5:]

# The 12 columns of a run interval, in the order of its text form.
RUN_FIELDS = [
    "run_start",
    "run_end",
    "job_id",
    "task_index",
    "machine_id",
    "end_event_type",
    "scheduling_class",
    "priority",
    "cpu_request",
    "memory_request",
    "disk_request",
    "different_machines",
]

# Event type codes, compared as text.
SUBMIT = "0"
SCHEDULE = "1"
EVICT = "2"
FAIL = "3"
FINISH = "4"
KILL = "5"
LOST = "6"
UPDATE_PENDING = "7"
UPDATE_RUNNING = "8"

# A run starts at a schedule and ends at evict, fail, finish, kill or lost.
RUN_START_TYPES = (SCHEDULE,)
RUN_END_TYPES = (EVICT, FAIL, FINISH, KILL, LOST)

# The longest decimal text of a signed 64-bit integer without sign.
MAX_TIME_CHARS = 19

# Usage samples last at most five minutes; times are in microseconds.
SAMPLE_PERIOD_MICROS = 300_000_000
