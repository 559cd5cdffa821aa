"""Exports for people: a dataset as a CSV file with a header row and display headings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# display headings of the retirement report table
RETIREMENT_HEADINGS = {"rank": "Rank", "no_of_employees": "No_of_Employees", "avg_age": "Avg_Age",
                       "avg_years_to_retirement": "Avg_Years_to_Retirement"}


def with_headings(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """The listed columns, in the listed order, renamed to their display headings."""
    return df.select(*[F.col(c).alias(h) for c, h in headings.items()])


def export_csv(df: DataFrame, out_dir: str, headings: dict[str, str] | None = None, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header row.  ``single_file`` is for report-sized tables (one
    task writes the file); large tables keep their partitioning, one header per part file."""
    out = with_headings(df, headings) if headings else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(out_dir)
