"""Workforce head-count: staff per rank, location, designation and region by gender, the
supervisory retirement report with its totals row, and the filled supervisory roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# supervisory ranks of the retirement report, matched exactly
SUPERVISORY_RANKS = ["Supervisor", "Assistant Supervisor", "Team Lead"]
RETIREMENT_AGE = 60
# head-count dimensions: name in the long table -> roster column
HEADCOUNT_DIMENSIONS = {"rank": "rank", "location": "location", "designation": "designation",
                        "region": "loc_name"}


def headcount_by_gender(roster: DataFrame, column: str) -> DataFrame:
    """Staff per value of ``column`` and gender; rows with either null are left out."""
    return (roster.where(F.col(column).isNotNull() & F.col("gender").isNotNull())
                  .groupBy(column, "gender").agg(F.count(F.lit(1)).alias("headcount")))


def headcount_sql(column: str) -> str:
    return (f"SELECT {column}, gender, count(*) AS headcount FROM staff_roster "
            f"WHERE {column} IS NOT NULL AND gender IS NOT NULL GROUP BY {column}, gender")


STAFF_COUNT_RANK_GENDER_SQL = headcount_sql("rank")
STAFF_COUNT_LOCATION_GENDER_SQL = headcount_sql("location")
STAFF_COUNT_DESIGNATION_GENDER_SQL = headcount_sql("designation")
STAFF_COUNT_REGION_GENDER_SQL = headcount_sql("loc_name")


def headcount_long(roster: DataFrame) -> DataFrame:
    """All four head-count groupings as one long table (dimension, value, gender, headcount),
    computed in one pass: each row is expanded once per dimension and aggregated together."""
    dims = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(col).alias("value"))
                     for name, col in HEADCOUNT_DIMENSIONS.items()])
    exploded = roster.select(F.inline(dims), "gender")
    return (exploded.where(F.col("value").isNotNull() & F.col("gender").isNotNull())
                    .groupBy("dimension", "value", "gender").agg(F.count(F.lit(1)).alias("headcount")))


STAFF_HEADCOUNT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {col} AS value, gender, count(*) AS headcount FROM staff_roster "
    f"WHERE {col} IS NOT NULL AND gender IS NOT NULL GROUP BY {col}, gender"
    for name, col in HEADCOUNT_DIMENSIONS.items())


def staff_roster_filled(roster: DataFrame, ranks: Sequence[str] = SUPERVISORY_RANKS,
                        retirement_age: int = RETIREMENT_AGE) -> DataFrame:
    return (roster.where(F.col("rank").isin(list(ranks)))
                  .select("emp_number", "rank", "age", "date_joined",
                          F.coalesce("date_joined_group", "date_joined").alias("date_joined_group"),
                          F.coalesce("employment_type", F.lit("UNKNOWN")).alias("employment_type"),
                          F.coalesce("sections", F.lit("UNKNOWN")).alias("sections"),
                          (F.lit(float(retirement_age)) - F.col("age")).alias("years_to_retirement")))


STAFF_ROSTER_FILLED_SQL = """
SELECT emp_number, rank, age, date_joined, coalesce(date_joined_group, date_joined) AS date_joined_group,
       coalesce(employment_type, 'UNKNOWN') AS employment_type, coalesce(sections, 'UNKNOWN') AS sections,
       60 - age AS years_to_retirement
FROM staff_roster WHERE rank IN ('Supervisor', 'Assistant Supervisor', 'Team Lead')
"""


def staff_retirement_report(roster: DataFrame, ranks: Sequence[str] = SUPERVISORY_RANKS,
                            retirement_age: int = RETIREMENT_AGE) -> DataFrame:
    """Per listed rank: employees, average age and average years to retirement (both rounded to
    2 decimals, halves to even), plus a 'TOTAL' row: the sum of employees and the plain mean of
    the rank rows' rounded averages (not re-rounded)."""
    filled = staff_roster_filled(roster, ranks, retirement_age)
    per_rank = (filled.groupBy("rank")
                      .agg(F.count(F.lit(1)).alias("no_of_employees"),
                           F.bround(F.avg("age"), 2).alias("avg_age"),
                           F.bround(F.avg("years_to_retirement"), 2).alias("avg_years_to_retirement")))
    total = per_rank.agg(F.lit("TOTAL").alias("rank"),
                         F.coalesce(F.sum("no_of_employees"), F.lit(0)).cast("bigint").alias("no_of_employees"),
                         F.avg("avg_age").alias("avg_age"),
                         F.avg("avg_years_to_retirement").alias("avg_years_to_retirement"))
    return per_rank.unionByName(total)


STAFF_RETIREMENT_REPORT_SQL = """
WITH r AS (SELECT rank, count(*) AS no_of_employees, round_even(avg(age), 2) AS avg_age,
  round_even(avg(60 - age), 2) AS avg_years_to_retirement FROM staff_roster
  WHERE rank IN ('Supervisor', 'Assistant Supervisor', 'Team Lead') GROUP BY rank)
SELECT * FROM r
UNION ALL SELECT 'TOTAL', CAST(coalesce(sum(no_of_employees), 0) AS BIGINT), avg(avg_age),
  avg(avg_years_to_retirement) FROM r
"""


def roster_ingest_split(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rows whose emp_number is present and unique, and the others with
    a reason.  Key counts come from an aggregation joined back; all copies of one number meet in
    one task, which the small roster allows."""
    counts = (roster.where(F.col("emp_number").isNotNull()).groupBy("emp_number")
                    .agg(F.count(F.lit(1)).alias("_copies")))
    tagged = roster.join(counts, "emp_number", "left")
    reason = F.when(F.col("emp_number").isNull(), F.lit("null_emp_number")) \
              .when(F.col("_copies") > 1, F.lit("repeated_emp_number"))
    tagged = tagged.withColumn("reason", reason)
    cols = roster.columns
    accepted = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return accepted, quarantined


STAFF_ROSTER_INGEST_SQL = """
SELECT * FROM staff_roster WHERE emp_number IS NOT NULL AND emp_number IN
  (SELECT emp_number FROM staff_roster WHERE emp_number IS NOT NULL GROUP BY emp_number HAVING count(*) = 1)
"""
