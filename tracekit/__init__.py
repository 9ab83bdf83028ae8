"""tracekit: cluster-trace and time-series analytics as Spark DataFrame jobs.

The package turns raw task-event logs into run intervals, joins runs to the
resource-usage samples that cover their start and end, exports results by key
in resumable batches, and computes tumbling and sliding window statistics over
stored series and wide-column cell tables.

Layout:

- ``sources``   readers: raw trace lines, typed scans, listings, series, cells
- ``functions`` column expressions and ordering helpers shared by the jobs
- ``operators`` DataFrame-in, DataFrame-out transformations
- ``sinks``     text and partitioned writers with their read-back helpers
- ``plans``     whole jobs over a folder of tables, plus reference SQL
- ``streaming`` Structured Streaming variants of the batch jobs
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
