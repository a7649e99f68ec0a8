"""logweave: log and event-stream analytics as Spark DataFrame jobs.

Sub-packages: ``sources`` and ``sinks`` (I/O), ``functions`` (column
expressions), ``operators`` (table-to-table building blocks), ``plans`` (the
analytics jobs) and ``streaming`` (Structured Streaming forms of the jobs).
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
