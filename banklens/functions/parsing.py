"""Strict parsing of the feed's text date and time, and the derived calendar columns.

A date counts only when it is a real calendar date written ``yyyy-MM-dd`` (``2024-02-30``,
``31/02/2024``, ``unknown`` and the empty text do not).  The hour of a line is the number before
the first ``:`` of its time text when that is one or two digits with value 0-23.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday number 0 = Monday ... 6 = Sunday)
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# one or two digits with value 0-23, then ':' or the end of the text
_HOUR_HEAD = r"^([01]?[0-9]|2[0-3])(:|\z)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def real_date(col: str | Column = "transaction_date") -> Column:
    """The date of a ``yyyy-MM-dd`` text when it names a real calendar day, else null.

    The shape check makes the plain cast strict (it would also take ``2024-2-5`` or a year
    alone); the cast itself rejects impossible days such as ``2024-02-30``."""
    c = _c(col)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def date_text_prefilter(col: str | Column, first, last) -> Column:
    """A text-range predicate implied by ``first <= real_date(col) <= last``.

    Real ``yyyy-MM-dd`` texts sort like their dates, so this comparison on the raw column can be
    pushed into the Parquet scan and skip row groups before any parsing happens.
    """
    c = _c(col)
    return (c >= F.date_format(F.lit(first).cast("date"), "yyyy-MM-dd")) & \
           (c <= F.date_format(F.lit(last).cast("date"), "yyyy-MM-dd"))


def valid_time(col: str | Column = "transaction_time") -> Column:
    """True when the text is ``HH:mm:ss`` with hour 0-23, minute and second 0-59."""
    return F.coalesce(_c(col).rlike(_TIME_SHAPE), F.lit(False))


def time_hour(col: str | Column = "transaction_time") -> Column:
    """The hour written before the first ':' when it is one or two digits in 0-23, else null.
    One regular-expression pass per value."""
    head = F.regexp_extract(_c(col), _HOUR_HEAD, 1)
    return F.nullif(head, F.lit("")).cast("int")


def weekday_num(date_col: str | Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_c(date_col))


def day_name(num_col: str | Column) -> Column:
    """English weekday name of a weekday number 0-6."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _c(num_col) + 1)


def month_text(date_col: str | Column) -> Column:
    return F.date_format(_c(date_col), "yyyy-MM")


def real_month(col: str | Column = "transaction_date") -> Column:
    """'yyyy-MM' of a real ``yyyy-MM-dd`` date text (its first seven characters), else null."""
    return F.when(real_date(col).isNotNull(), F.substring(_c(col), 1, 7))


def feed_features(txn: DataFrame) -> DataFrame:
    """Add the parsed and derived columns every dashboard job starts from.

    ``txn_date`` (date), ``txn_month`` ('yyyy-MM'), ``txn_weekday`` (0 = Monday) and
    ``txn_hour`` (0-23); each is null when the raw text does not qualify.
    """
    d = real_date("transaction_date")
    return (txn.withColumn("txn_date", d)
               .withColumn("txn_month", F.when(F.col("txn_date").isNotNull(), F.substring("transaction_date", 1, 7)))
               .withColumn("txn_weekday", weekday_num("txn_date"))
               .withColumn("txn_hour", time_hour("transaction_time")))
