"""End-of-day collection statement and its reconciliation against the ledger.

For every statement day the statement lists the collection credits posted to the settlement
accounts of the collection agreements (header, detail and trailer rows of nine text columns).
The ledger listing of one display account is then reconciled against it: ledger entries whose
comment does not start like any value in the statement's bank column become exception rows,
and the file's trailer is recomputed.

All functions work on a set of days at once (column ``day``): one distributed job computes
every day from its own rows, so a backfill over months is the same plan as a single day.
Sizes: the context (settlement accounts x days) is bounded by the agreement list and the day
range, so it is broadcast; entries are numbered without a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.functions.text import (
    balance_after, cheque_text, compact_date, csv_line, debit_credit_code, join_with_blanks,
    truncated_number_text, two_decimals_text, whole_number_text,
)
from banklens.operators.rownum import row_numbers
from banklens.session import ensure_checkpoint_dir

# collection agreements of the statement and the narration code of each
AGREEMENT_NARRATION = {61: "E", 10084: "I"}
OTHER_NARRATION = "M"
FILE_COLUMNS = ["head", "crdb", "bank", "account_number", "surname", "statement_date",
                "prev_balance", "currency_code", "extra"]
BANK_PREFIX_LEN = 14
# default run: the display account of agreement 10084's settlement account, one business day,
# and one month for the multi-day jobs
DEFAULT_ACCOUNT = "6100010084"
DEFAULT_DAY = dt.date(2024, 11, 5)
DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY = dt.date(2024, 11, 1), dt.date(2024, 11, 30)
ENTRY_COLUMNS = ["seq_no", "cnt", "bank_transaction_number", "fk_deposit_accoacc", "trans_ser_num",
                 "entry_ser_num", "prev_acc_balance", "reverse_flag", "value_date", "narration",
                 "trx_date", "debit_credit_flag", "entry_amount", "entry_comments", "cheque_number",
                 "transaction_narration"]
LISTING_COLUMNS = ["sn", "trans_ser_num", "unit", "transactiondate", "trx_timestamp", "userid",
                   "transactions", "justification", "entryamount", "balance", "drcr", "chequeno",
                   "comments"]


def previous_day(as_of: dt.date | None = None) -> dt.date:
    """The statement day of a run on ``as_of`` (default today): the day before."""
    return (as_of or dt.date.today()) - dt.timedelta(days=1)


def days_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` (both included), column ``day``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))


def day_bounds(days: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day of a set of days (a one-row aggregate), used as literal range
    predicates so that date filters reach the Parquet scans."""
    r = days.agg(F.min("day").alias("_first"), F.max("day").alias("_last")).first()
    return r["_first"], r["_last"]


def narration_code(agreement_col: str = "cp_agreement_no"):
    code = None
    for agreement, letter in AGREEMENT_NARRATION.items():
        cond = F.col(agreement_col) == agreement
        code = F.when(cond, F.lit(letter)) if code is None else code.when(cond, F.lit(letter))
    return code.otherwise(F.lit(OTHER_NARRATION))


# --- context and entries --------------------------------------------------------------------

def account_context(tables: dict[str, DataFrame], days: DataFrame,
                    agreements: Sequence[int] = tuple(AGREEMENT_NARRATION)) -> DataFrame:
    """Settlement accounts of the agreements for every day: account_number (display number),
    dep_acc_number, surname, currency_code, day.  One row per distinct combination."""
    a = tables["cp_agreement"].where(F.col("cp_agreement_no").isin(list(agreements)))
    d = tables["deposit_account"]
    c = tables["currency_code"]
    p = tables["profits_account"].where(F.col("secondary_acc").isNotNull() & (F.col("secondary_acc") != "1"))
    cu = tables["bank_customer"]
    ctx = (a.join(d, a["tp_dep_account_no"] == d["account_number"])
            .join(c, d["fk_currencyid_curr"] == c["id_currency"])
            .join(p, p["dep_acc_number"] == d["account_number"])
            .join(cu, p["cust_id"] == cu["cust_id"], "left")
            .select(p["account_number"], p["dep_acc_number"], cu["surname"],
                    c["short_descr"].alias("currency_code"))
            .distinct())
    # every settlement account on every requested day: a product of two small dimensions (the
    # agreements' accounts and the day range), broadcast
    return ctx.crossJoin(F.broadcast(days.select("day")))


def collection_entries(tables: dict[str, DataFrame], ctx: DataFrame, days: DataFrame,
                       agreements: Sequence[int] = tuple(AGREEMENT_NARRATION),
                       detail_parameters: DataFrame | None = None,
                       bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Collection credits on the context accounts, each day numbered 1..cnt by
    (fk_deposit_accoacc, trans_ser_num, entry_ser_num); one row per match of context row,
    ledger entry, recording and channel record (repeated records give repeated rows).

    ``detail_parameters`` (optional, off by default) is a pre-filtered parameter table joined to
    every entry with no key, as some installations configure the statement; it reads no column,
    but each of its rows repeats the entries."""
    # the day range as literals, so the date predicates reach the Parquet scans
    first, last = bounds or day_bounds(days)
    f = tables["ledger_entry"].where(F.col("trx_date").between(F.lit(first), F.lit(last)))
    r = tables["trx_recording"].where(F.col("trx_date").between(F.lit(first), F.lit(last)))
    c = (tables["ol_collection"].where(F.col("trx_date").between(F.lit(first), F.lit(last)))
                                .where(F.col("cp_agreement_no").isin(list(agreements))))
    keys = F.broadcast(ctx.select(F.col("dep_acc_number").alias("_dep"), F.col("day")))
    g = (f.join(keys, (f["fk_deposit_accoacc"] == keys["_dep"]) & (f["trx_date"] == keys["day"]))
          .join(r, (r["trx_date"] == f["trx_date"]) & (r["trx_unit"] == f["trx_unit"]) &
                   (r["trx_usr"] == f["trx_usr"]) & (r["trx_credit_sn"] == f["trx_sn"]))
          .join(c, (c["trx_date"] == r["trx_date"]) & (c["trx_unit"] == r["trx_unit"]) &
                   (c["trx_usr"] == r["trx_usr"]) & (c["trx_usr_sn_gl"] == r["trx_sn"])))
    narr = F.trim(F.substring(c["orig_ref_no"], 4, 26))
    g = g.select(
        F.col("day"),
        c["dias_reference_no"].alias("bank_transaction_number"),
        f["fk_deposit_accoacc"], f["trans_ser_num"], f["entry_ser_num"], f["prev_acc_balance"],
        f["reverse_flag"], f["value_date"], narration_code().alias("narration"), f["trx_date"],
        f["debit_credit_flag"], f["entry_amount"], f["entry_comments"], f["cheque_number"],
        F.when(narr != "", narr).alias("transaction_narration"))
    if detail_parameters is not None:
        g = g.join(F.broadcast(detail_parameters.select(F.lit(1).alias("_p"))), F.lit(True), "left").drop("_p")
    numbered = row_numbers(g, ["fk_deposit_accoacc", "trans_ser_num", "entry_ser_num"], ["day"], "seq_no")
    counts = numbered.groupBy("day").agg(F.count(F.lit(1)).alias("cnt"))
    return numbered.join(F.broadcast(counts), "day").select("day", *ENTRY_COLUMNS)


# --- statement file rows --------------------------------------------------------------------

def _text_row(*cols) -> list:
    return [c.cast("string").alias(name) for c, name in zip(cols, FILE_COLUMNS)]


def statement_file_rows(ctx: DataFrame, entries: DataFrame, bank_parameters: DataFrame) -> DataFrame:
    """Header (per context row), distinct detail (per entry) and trailer (per context row) rows
    of every day, as nine text columns plus ``day``."""
    # the institution label: the one row of the parameter table
    label = bank_parameters.agg(F.max("bank_name")).scalar()
    null = F.lit(None).cast("string")
    first = entries.where(F.col("seq_no") == 1).select("day", F.col("prev_acc_balance").alias("_first_prev"))
    header = (ctx.join(first, "day", "left")
                 .select("day", *_text_row(F.lit("H"), F.lit("CRDB"), label, F.col("account_number"),
                                           F.col("surname"), compact_date("day"),
                                           two_decimals_text("_first_prev"), F.col("currency_code"), null))
                 .distinct())
    detail = (entries.select("day", *_text_row(
                  F.lit("D"), F.col("bank_transaction_number"), F.col("entry_comments"),
                  cheque_text("cheque_number"), whole_number_text("entry_amount"),
                  debit_credit_code("debit_credit_flag"), compact_date("trx_date"),
                  compact_date("value_date"), F.col("narration")))
              .distinct())
    last = entries.where(F.col("seq_no") == F.col("cnt")).select(
        "day", "cnt", balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag").alias("_bal"))
    trailer = (ctx.join(last, "day", "left")
                  .select("day", *_text_row(F.lit("T"), F.coalesce(F.col("cnt").cast("string"), F.lit("0")),
                                            F.coalesce(whole_number_text("_bal"), F.lit("0")),
                                            compact_date("day"), null, null, null, null, null))
                  .distinct())
    return header.unionByName(detail).unionByName(trailer)


# --- ledger listing and reconciliation ------------------------------------------------------

def account_ledger(tables: dict[str, DataFrame], account: str, days: DataFrame,
                   bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Ledger listing of the display account for every day: running balance, D/C code and
    joined comments; ordered by posting time within a day."""
    first, last = bounds or day_bounds(days)
    p = tables["profits_account"].where(F.col("account_number") == account).select("dep_acc_number")
    f = tables["ledger_entry"].where(F.col("trx_date").between(F.lit(first), F.lit(last)))
    f = (f.join(F.broadcast(p), f["fk_deposit_accoacc"] == p["dep_acc_number"])
          .join(F.broadcast(days.select("day")), f["trx_date"] == F.col("day")))
    return f.select(
        "day", F.col("trx_sn").alias("sn"), "trans_ser_num", F.col("trx_unit").alias("unit"),
        F.date_format("trx_date", "dd MMM yyyy").alias("transactiondate"), "trx_timestamp",
        F.col("trx_usr").alias("userid"), F.col("id_transact").alias("transactions"),
        F.col("id_justific").alias("justification"), F.col("entry_amount").alias("entryamount"),
        balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag").alias("balance"),
        debit_credit_code("debit_credit_flag").alias("drcr"), F.col("cheque_number").alias("chequeno"),
        join_with_blanks("entry_comments", "comments1", "comments2", "comments3", "comments4").alias("comments"))


def unmatched_entries(listing: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Listing rows whose first 14 comment characters equal no bank value of the same day's
    statement rows (null equals null)."""
    tagged = listing.withColumn("bank", F.substring("comments", 1, BANK_PREFIX_LEN))
    banks = file_rows.select(F.col("day").alias("_fday"), F.col("bank").alias("_fbank")).distinct()
    cond = (tagged["day"] == banks["_fday"]) & tagged["bank"].eqNullSafe(banks["_fbank"])
    return tagged.join(banks, cond, "left_anti").drop("sn")


def exception_rows(unmatched: DataFrame) -> DataFrame:
    """Unmatched entries in the statement layout (extra detail rows)."""
    s = F.date_format("trx_timestamp", "yyyyMMdd")
    null = F.lit(None).cast("string")
    return unmatched.select("day", *_text_row(
        F.lit("D"), F.concat(s, F.col("trans_ser_num").cast("string")),
        F.trim(F.substring("comments", 1, BANK_PREFIX_LEN)), null,
        truncated_number_text("entryamount"), F.col("drcr"), s, s, null))


def trailer_counts(file_rows: DataFrame, exceptions: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: detail rows plus exception rows with a non-null crdb."""
    details = file_rows.where((F.col("head") == "D") & F.col("crdb").isNotNull()).select("day")
    extra = exceptions.where(F.col("crdb").isNotNull()).select("day")
    counts = details.unionByName(extra).groupBy("day").agg(F.count(F.lit(1)).alias("_n"))
    return (days.select("day").join(counts, "day", "left")
                .select("day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("trailer_count")))


def closing_balances(listing: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: balance after the last posting (latest timestamp, then larger trans_ser_num, then
    larger sn); null when the account has no entry that day."""
    last = listing.groupBy("day").agg(
        F.max_by("balance", F.struct("trx_timestamp", "trans_ser_num", "sn")).alias("closing_balance"))
    return days.select("day").join(last, "day", "left")


def file_dates(unmatched: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: the smallest ddMMyyyy text of the exception timestamps (character order)."""
    d = unmatched.groupBy("day").agg(F.min(F.date_format("trx_timestamp", "ddMMyyyy")).alias("file_date"))
    return days.select("day").join(d, "day", "left")


def statement_lines(file_rows: DataFrame, exceptions: DataFrame, trailer_count: DataFrame,
                    closing: DataFrame) -> DataFrame:
    """The statement file of every day as CSV lines with their section (1 header, 2 detail,
    3 exception, 4 trailer).  Rows equal in all nine columns are kept once in their earliest
    section, then values are trimmed and joined."""
    head = file_rows.where(F.col("head") == "H").withColumn("section", F.lit(1))
    detail = file_rows.where(F.col("head") == "D").withColumn("section", F.lit(2))
    exc = exceptions.withColumn("section", F.lit(3))
    trailer = (file_rows.where(F.col("head") == "T")
                        .join(trailer_count, "day", "left").join(closing, "day", "left")
                        .withColumn("crdb", F.col("trailer_count").cast("string"))
                        .withColumn("bank", two_decimals_text("closing_balance"))
                        .select("day", *FILE_COLUMNS).withColumn("section", F.lit(4)))
    rows = head.unionByName(detail).unionByName(exc).unionByName(trailer)
    kept = rows.groupBy("day", *FILE_COLUMNS).agg(F.min("section").alias("section"))
    line = csv_line(*[F.trim(F.col(c)) for c in FILE_COLUMNS])
    return kept.select("day", F.col("section").cast("int").alias("section"), line.alias("line"))


def reconciliation_summary(listing: DataFrame, unmatched: DataFrame, file_rows: DataFrame,
                           days: DataFrame) -> DataFrame:
    """Per statement day: the account's ledger entries, how many of them (and how much) the
    statement accounts for and how many it does not, and the statement's detail rows."""
    zero = F.lit(0).cast("decimal(18,2)")
    all_ = listing.groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.sum("entryamount").alias("_amt"))
    um = unmatched.groupBy("day").agg(F.count(F.lit(1)).alias("_un"), F.sum("entryamount").alias("_uamt"))
    det = file_rows.where(F.col("head") == "D").groupBy("day").agg(F.count(F.lit(1)).alias("_det"))
    j = days.select("day").join(all_, "day", "left").join(um, "day", "left").join(det, "day", "left")
    n, un = F.coalesce("_n", F.lit(0)), F.coalesce("_un", F.lit(0))
    amt, uamt = F.coalesce("_amt", zero), F.coalesce("_uamt", zero)
    return j.select(F.col("day").alias("statement_date"), n.cast("bigint").alias("ledger_entries"),
                    (n - un).cast("bigint").alias("matched_entries"), un.cast("bigint").alias("unmatched_entries"),
                    (amt - uamt).cast("decimal(18,2)").alias("matched_amount"),
                    uamt.cast("decimal(18,2)").alias("unmatched_amount"),
                    F.coalesce("_det", F.lit(0)).cast("bigint").alias("statement_details"))


# --- single-entry bundle --------------------------------------------------------------------

class StatementRun:
    """All intermediate results of the statement and reconciliation of one display account over
    a set of days, built lazily on first use and shared by the jobs that need them.

    The results that several later steps read (entries, file rows, listing, unmatched entries)
    are checkpointed to the shared checkpoint folder: every later plan starts from the stored
    rows instead of repeating the joins, and the stored rows survive the loss of an executor.
    They are sized by the account's postings on the statement days, not by the ledger."""

    _CHECKPOINTED = {"entries", "file_rows", "listing", "unmatched"}

    def __init__(self, tables: dict[str, DataFrame], account: str, days: DataFrame,
                 agreements: Sequence[int] = tuple(AGREEMENT_NARRATION)):
        self.tables, self.account, self.days, self.agreements = tables, account, days, agreements
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            df = build()
            if name in self._CHECKPOINTED:
                ensure_checkpoint_dir(df.sparkSession)
                df = df.checkpoint(eager=True)
            self._cache[name] = df
        return self._cache[name]

    @property
    def bounds(self):
        if "bounds" not in self._cache:
            self._cache["bounds"] = day_bounds(self.days)
        return self._cache["bounds"]

    @property
    def context(self):
        return self._get("context", lambda: account_context(self.tables, self.days, self.agreements))

    @property
    def entries(self):
        return self._get("entries", lambda: collection_entries(self.tables, self.context, self.days,
                                                                         self.agreements, bounds=self.bounds))

    @property
    def file_rows(self):
        return self._get("file_rows", lambda: statement_file_rows(
            self.context, self.entries, self.tables["bank_parameters"]))

    @property
    def listing(self):
        return self._get("listing", lambda: account_ledger(self.tables, self.account, self.days,
                                                                     bounds=self.bounds))

    @property
    def unmatched(self):
        return self._get("unmatched", lambda: unmatched_entries(self.listing, self.file_rows))

    @property
    def exceptions(self):
        return self._get("exceptions", lambda: exception_rows(self.unmatched))

    @property
    def trailer_count(self):
        return self._get("trailer", lambda: trailer_counts(self.file_rows, self.exceptions, self.days))

    @property
    def closing(self):
        return self._get("closing", lambda: closing_balances(self.listing, self.days))

    @property
    def file_date(self):
        return self._get("file_date", lambda: file_dates(self.unmatched, self.days))

    @property
    def summary(self):
        return self._get("summary", lambda: reconciliation_summary(
            self.listing, self.unmatched, self.file_rows, self.days))

    @property
    def lines(self):
        return self._get("lines", lambda: statement_lines(
            self.file_rows, self.exceptions, self.trailer_count, self.closing))

