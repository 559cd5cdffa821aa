"""banklens: bank-transaction analytics, workforce head-count and end-of-day statement
reconciliation as Spark DataFrame jobs.

Every public job takes DataFrames (or a folder of Parquet tables) and returns a DataFrame;
the heavy lifting is left to Spark's optimizer and built-in expressions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "jobs", "streaming"]
