"""Staff jobs: roster ingest with employee-number checks and the head-count refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklens.plans import workforce
from banklens.sources.tables import SCHEMAS


def ingest_roster(roster: DataFrame, out_dir: str) -> DataFrame:
    """Write rows with a present, unique emp_number to ``<out_dir>/staff_roster`` and the others
    (all copies of a repeated number, null numbers) with a reason to ``<out_dir>/quarantine``.
    Values are kept exactly as read.  Returns the written roster."""
    accepted, quarantined = workforce.roster_ingest_split(roster)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/staff_roster")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return roster.sparkSession.read.schema(SCHEMAS["staff_roster"]).parquet(f"{out_dir}/staff_roster")


def refresh_headcounts(roster: DataFrame, out_dir: str) -> DataFrame:
    """Compute the four head-count-by-gender datasets in one pass and write one dataset per
    dimension (``<out_dir>/headcount/dimension=<name>``).  Returns the long table."""
    long = workforce.headcount_long(roster)
    long.repartition("dimension").write.mode("overwrite").partitionBy("dimension") \
        .parquet(f"{out_dir}/headcount")
    back = roster.sparkSession.read.schema(long.schema).parquet(f"{out_dir}/headcount")
    return back.select("dimension", "value", "gender", "headcount")
