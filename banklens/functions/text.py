"""Text formats of the end-of-day statement file.

Numbers are written without padding: whole numbers rounded half away from zero, balances with
exactly two decimals; dates as ``yyyyMMdd``; a null part of a joined comment counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number_text(col: str | Column) -> Column:
    """Decimal rounded half away from zero to a whole number, as plain digits."""
    return F.round(_c(col), 0).cast("decimal(38,0)").cast("string")


def truncated_number_text(col: str | Column) -> Column:
    """Decimal cut toward zero to a whole number, as plain digits."""
    return _c(col).cast("bigint").cast("string")


def two_decimals_text(col: str | Column) -> Column:
    """Decimal rounded half away from zero to two decimals, written with exactly two."""
    return F.round(_c(col), 2).cast("decimal(38,2)").cast("string")


def compact_date(col: str | Column) -> Column:
    return F.date_format(_c(col), "yyyyMMdd")


def cheque_text(col: str | Column) -> Column:
    """Cheque number digits; null when there is no cheque (0) or no value."""
    c = _c(col)
    return F.when(c != 0, c.cast("string"))


def debit_credit_code(flag: str | Column) -> Column:
    """'D' for a debit (flag '1'), otherwise 'C' (null flag included)."""
    return F.when(_c(flag) == "1", F.lit("D")).otherwise(F.lit("C"))


def balance_after(prev_balance: str | Column, amount: str | Column, flag: str | Column) -> Column:
    """Balance after posting: a debit (flag '1') subtracts the amount, anything else adds it."""
    p, a = _c(prev_balance), _c(amount)
    return F.when(_c(flag) == "1", p - a).otherwise(p + a).cast("decimal(18,2)")


def join_with_blanks(*cols: str | Column) -> Column:
    """Join parts with single blanks, a null part taken as the empty text."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(_c(c), F.lit("")))
    return F.concat(*parts)


def csv_field(col: str | Column) -> Column:
    """One CSV value: empty for null, quoted (inner quotes doubled) when it holds a comma, a
    quote or a line break, else as is."""
    c = _c(col)
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(*cols: str | Column) -> Column:
    """Values joined by commas, trailing commas removed."""
    joined = F.concat_ws(",", *[csv_field(c) for c in cols])
    return F.regexp_replace(joined, ",+$", "")
