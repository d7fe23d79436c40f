"""eventide: event-time analytics on Spark DataFrames and Structured Streaming.

Operators are plain functions that take and return DataFrames. Jobs in
``eventide.plans`` bind them to stored tables; each job takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
