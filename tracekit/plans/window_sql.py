"""Reference SQL for the window jobs, written for DuckDB over the stored tables.

Windows are enumerated by index ``k`` and joined to the rows they hold, the
plainest statement of ``tick in [k * step, k * step + size)``; the jobs
compute the same result by slicing instead.
"""

EXTENT, SIZE, STEP = 500_000, 100_000, 50_000

_MEAN = "avg(value)"

# Number with the text's surrounding white space removed, or null.
_CELL_NUMBER = (
    "CASE WHEN regexp_full_match(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g'), "
    "'-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


def _cell_column_cte(family: str, qualifier: str, bounded: bool = True) -> str:
    bound = f"AND row_key >= 0 AND row_key < {EXTENT}" if bounded else ""
    return f"""
column_cells AS (
  SELECT table_name, row_key, max_by(value, version) AS value
  FROM wide_cells WHERE family = '{family}' AND qualifier = '{qualifier}' {bound}
  GROUP BY table_name, row_key
),
cell_series AS (
  SELECT table_name, row_key AS tick, v.value AS raw, {_CELL_NUMBER} AS value
  FROM column_cells AS v
)"""


def _windowed(source: str, keys: str, size: int, step: int, with_avg: bool = True) -> str:
    n_windows = -(-EXTENT // step)
    avg = f", {_MEAN} AS avg_value" if with_avg else ""
    return f"""
SELECT {keys}, k * {step} AS window_start, k * {step} + {size} AS window_end,
       count(*) AS n{avg}
FROM {source} JOIN range(0, {n_windows}) AS g(k)
  ON tick >= k * {step} AND tick < k * {step} + {size}
WHERE tick >= 0 AND tick < {EXTENT}
GROUP BY {keys}, k"""


SCAN_SERIES_SQL = f"SELECT series_id, tick, value FROM series_points WHERE tick >= 0 AND tick < {EXTENT}"

TUMBLING_AVERAGE_SQL = _windowed("series_points", "series_id", SIZE, SIZE)

SLIDING_AVERAGE_SQL = _windowed("series_points", "series_id", SIZE, STEP)

SLIDING_COUNT_SQL = _windowed("series_points", "series_id", SIZE, STEP, with_avg=False)

WRITE_STAMPED_RESULT_SQL = TUMBLING_AVERAGE_SQL

TUMBLING_AVERAGE_SERIES_JOB_SQL = TUMBLING_AVERAGE_SQL

LATEST_CELL_VERSIONS_SQL = """
SELECT table_name, row_key, family, qualifier, max(version) AS version,
       max_by(value, version) AS value
FROM wide_cells GROUP BY table_name, row_key, family, qualifier"""

SCAN_CELL_COLUMN_SQL = "WITH" + _cell_column_cte("random", "data") + "\nSELECT * FROM cell_series"

TUMBLING_AVERAGE_CELLS_SQL = (
    "WITH" + _cell_column_cte("random", "data") + _windowed("cell_series", "table_name", SIZE, SIZE)
)

SLIDING_AVERAGE_CELLS_JOB_SQL = (
    "WITH" + _cell_column_cte("random", "data") + _windowed("cell_series", "table_name", SIZE, STEP)
)

SLIDING_COUNT_CELLS_JOB_SQL = (
    "WITH"
    + _cell_column_cte("random", "data")
    + _windowed("cell_series", "table_name", SIZE, STEP, with_avg=False)
)

SLIDING_COUNT_BY_VALUE_SQL = (
    "WITH"
    + _cell_column_cte("random", "kind")
    + """,
kinds AS (SELECT table_name, tick, raw AS value FROM cell_series),
counted AS ("""
    + _windowed("kinds", "table_name, value", SIZE, STEP, with_avg=False)
    + """
)
SELECT table_name, window_start, window_end, value, n FROM counted"""
)

CELL_AVERAGE_DEFAULT_SQL = (
    "WITH"
    + _cell_column_cte("random", "data", bounded=False)
    + """
SELECT table_name, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n,
       """
    + _MEAN
    + """ AS avg_value
FROM cell_series WHERE tick >= 0 GROUP BY table_name"""
)

# Every data set over fifths of its own length; windows of cell tables overlap by half.
AVERAGE_STORED_DATASETS_SQL = (
    "WITH"
    + _cell_column_cte("random", "data", bounded=False)
    + """,
ticks AS (
  SELECT 'file' AS source, CAST(series_id AS VARCHAR) AS dataset, tick, value FROM series_points WHERE tick >= 0
  UNION ALL SELECT 'cells', table_name, tick, value FROM cell_series WHERE tick >= 0
),
sizes AS (
  SELECT source, dataset, (max(tick) + 5) // 5 AS size,
         CASE source WHEN 'file' THEN (max(tick) + 5) // 5 ELSE ((max(tick) + 5) // 5 + 1) // 2 END AS step
  FROM ticks GROUP BY source, dataset
)
SELECT source, dataset, size, k * step AS window_start, count(*) AS n, avg(value) AS avg_value
FROM ticks JOIN sizes USING (source, dataset) JOIN range(0, 12) AS g(k)
  ON tick >= k * step AND tick < k * step + size
GROUP BY source, dataset, size, step, k"""
)
