"""Column expressions shared by the jobs: strict parsing of the feed's text fields, derived
calendar columns, and the text formats of the statement file.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from banklens.functions.parsing import (
    DAY_NAMES, day_name, feed_features, real_date, time_hour, valid_time, weekday_num,
)

__all__ = ["DAY_NAMES", "day_name", "feed_features", "real_date", "time_hour", "valid_time",
           "weekday_num"]
