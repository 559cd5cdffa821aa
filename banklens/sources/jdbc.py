"""Reading the core-banking tables straight from the bank's relational database.

The end-of-day statement jobs only need the DataFrames of the base tables; where those live in
a database, Spark's JDBC source reads them in parallel.  This module only builds the option
map: the URL, user and password come from the caller (never from code).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from banklens.sources.tables import SCHEMAS


def jdbc_options(url: str, table: str, *, user: str | None = None, password: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, driver: str | None = None,
                 query: str | None = None, day_column: str | None = None,
                 day: dt.date | None = None) -> dict[str, str]:
    """Options for ``spark.read.format('jdbc')``.

    A ``partition_column`` with bounds splits the read into ``num_partitions`` parallel range
    queries; without it the whole table comes through one connection, which does not scale.
    ``query`` reads a sub-select instead of a table (it cannot be combined with partitioning).
    ``day_column`` and ``day`` leave the choice of one day's rows to the database, so that a day's
    extract does not pull the whole table; this works with a partitioned read too.
    """
    opts: dict[str, str] = {"url": url, "fetchsize": str(fetch_size)}
    if query is not None:
        if partition_column:
            raise ValueError("a query source cannot be range-partitioned; use a table")
        if day is not None:
            raise ValueError("a query source names its own day; use a table")
        opts["query"] = query
    elif day is not None:
        if day_column is None:
            raise ValueError("a day needs its day_column")
        following = day + dt.timedelta(days=1)
        opts["dbtable"] = (f"(SELECT * FROM {table} WHERE {day_column} >= DATE '{day:%Y-%m-%d}' "
                           f"AND {day_column} < DATE '{following:%Y-%m-%d}') day_rows")
    else:
        opts["dbtable"] = table
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return opts


def read_jdbc_table(spark: SparkSession, name: str, options: dict[str, str]) -> DataFrame:
    """Read a core-banking table over JDBC and cast it to the table's fixed schema."""
    df = spark.read.format("jdbc").options(**options).load()
    cols = {c.lower(): c for c in df.columns}
    return df.select([df[cols[f.name]].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
