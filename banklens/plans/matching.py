"""One-to-one matching of the collection statement with the ledger, and the trace of collected payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.text import debit_credit_code
from banklens.operators.rownum import row_numbers

MATCH_DAYS = 5


# --- statement rows and ledger entries ------------------------------------------------------

def statement_side(file_rows: DataFrame) -> DataFrame:
    """The detail rows of the statement files: reference, value_date, amount and drcr."""
    return file_rows.where(F.col("head") == "D").select(
        F.col("crdb").alias("reference"), F.to_date("currency_code", "yyyyMMdd").alias("value_date"),
        F.col("surname").cast("decimal(18,0)").alias("amount"), F.col("statement_date").alias("drcr"))


def ledger_side(ledger: DataFrame, context: DataFrame, first, last) -> DataFrame:
    """Ledger entries of the statement's accounts within the dates, amounts rounded to whole numbers."""
    accounts = context.select(F.col("dep_acc_number").alias("fk_deposit_accoacc")).distinct()
    return (ledger.where(F.col("trx_date").between(F.lit(first), F.lit(last)))
                  .join(accounts, "fk_deposit_accoacc", "left_semi")
                  .select("trans_ser_num", "entry_ser_num", "trx_date", F.round("entry_amount", 0).cast("decimal(18,0)").alias("amount"),
                          debit_credit_code("debit_credit_flag").alias("drcr")))


def _runs_of_pairs(days: int):
    """A function that pairs the rows of one amount, given only how many there are on each day.

    Rows of a day are taken in order, so a run of pairs is (statement day, first row, ledger day, first row,
    length).  Both sides move forward only: an entry too early for the current statement row is too early for
    all later ones."""
    @F.pandas_udf("array<array<bigint>>")
    def pair(file_days, file_counts, entry_days, entry_counts):
        def runs(fd, fn, ed, en):
            out, i, j, used_f, used_e = [], 0, 0, 0, 0
            while i < len(fd) and j < len(ed):
                if ed[j] < fd[i] - days:
                    j, used_e = j + 1, 0
                elif ed[j] > fd[i] + days:
                    i, used_f = i + 1, 0
                else:
                    n = min(fn[i] - used_f, en[j] - used_e)
                    out.append([fd[i], used_f + 1, ed[j], used_e + 1, n])
                    used_f, used_e = used_f + n, used_e + n
                    if used_e == en[j]:
                        j, used_e = j + 1, 0
                    if used_f == fn[i]:
                        i, used_f = i + 1, 0
            return out
        import pandas as pd
        return pd.Series([runs(*row) for row in zip(file_days, file_counts, entry_days, entry_counts)], dtype=object)
    return pair


def match_one_to_one(file_rows: DataFrame, entries: DataFrame, days: int = MATCH_DAYS) -> DataFrame:
    """Pair statement rows (``statement_side``) with ledger entries (``ledger_side``) of equal amount and
    direction whose dates lie at most ``days`` apart; each row is used once.

    Statement rows choose in order of value date and reference, each the first free entry by date, serial and
    leg; as all ranges of days are equally long, no other choice gives more pairs.  Returns a row per pair
    ('matched') and per row left over ('file_only', 'ledger_only').

    The choice needs only the number of rows per amount, direction and day.  These counts, at most one per
    calendar day, are all that meets in one task; the rows themselves are numbered within their day and joined
    by number, so an amount that very many rows share is spread over many tasks."""
    kind = ["amount", "drcr"]
    f = row_numbers(file_rows, ["reference"], [*kind, "value_date"], "_file_row")
    e = row_numbers(entries, ["trans_ser_num", "entry_ser_num"], [*kind, "trx_date"], "_entry_row")

    def per_day(rows, day, name):
        return (rows.where(F.col(day).isNotNull() & F.col("amount").isNotNull())
                    .groupBy(*kind, F.unix_date(day).cast("bigint").alias("day")).agg(F.count(F.lit(1)).alias("n"))
                    .groupBy(*kind).agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias(name)))
    counts = per_day(f, "value_date", "_f").join(per_day(e, "trx_date", "_e"), kind)
    run = F.explode(_runs_of_pairs(days)("_f.day", "_f.n", "_e.day", "_e.n"))
    part = [F.col("_run")[i] for i in range(5)]
    runs = counts.select(*kind, run.alias("_run")).select(
        *kind, F.date_from_unix_date(part[0].cast("int")).alias("value_date"), part[1].alias("_first"), part[4].alias("_n"),
        F.date_from_unix_date(part[2].cast("int")).alias("_entry_date"), part[3].alias("_entry_first"))
    r = runs.select(*[F.col(c).alias(f"_r_{c}") for c in runs.columns])
    placed = f.join(r, (f["amount"] == r["_r_amount"]) & (f["drcr"] == r["_r_drcr"]) & (f["value_date"] == r["_r_value_date"]) &
                    (f["_file_row"] >= r["_r__first"]) & (f["_file_row"] < r["_r__first"] + r["_r__n"]), "left").select(
        "reference", "value_date", F.col("amount").alias("_amount"), F.col("drcr").alias("_drcr"), F.col("_r__entry_date").alias("_date"),
        (F.col("_r__entry_first") + F.col("_file_row") - F.col("_r__first")).alias("_row"), F.lit(True).alias("_in_file"))
    both = placed.join(e, (placed["_amount"] == e["amount"]) & (placed["_drcr"] == e["drcr"]) & (placed["_date"] == e["trx_date"]) &
                       (placed["_row"] == e["_entry_row"]), "full_outer")
    status = (F.when(F.col("_in_file").isNull(), F.lit("ledger_only"))
               .when(F.col("_entry_row").isNull(), F.lit("file_only")).otherwise(F.lit("matched")))
    return both.select(status.alias("status"), "reference", "value_date", "trans_ser_num", "entry_ser_num", "trx_date",
                       F.coalesce("_drcr", "drcr").alias("drcr"), F.coalesce("_amount", "amount").alias("amount"))


# --- collected payments ---------------------------------------------------------------------

def collection_payment_trace(collections: DataFrame, recordings: DataFrame, ledger: DataFrame, agreements: DataFrame) -> DataFrame:
    """Every distinct collection record with the ledger entries that credit it, the account that paid and the
    account that its agreement names.

    Status: 'not_credited' without a credit, 'ok' when the agreement's account was credited, otherwise
    'other_account'.  The paying account is that of the first debit leg of the same transaction."""
    posting = ["trx_date", "trx_unit", "trx_usr"]
    records = collections.distinct().withColumnRenamed("trx_usr_sn_gl", "trx_sn")
    recorded = recordings.select(*posting, "trx_sn", "trx_credit_sn").distinct()
    debit = F.coalesce(F.col("debit_credit_flag") == "1", F.lit(False))
    credits = ledger.where(~debit).select(*posting, F.col("trx_sn").alias("trx_credit_sn"), "trans_ser_num", "entry_ser_num",
                                          F.col("fk_deposit_accoacc").alias("credited_account"), F.col("entry_amount").alias("amount"))
    # recordings are unique by posting and serial, so credits found through them stay single
    credited = recorded.join(credits, [*posting, "trx_credit_sn"]).drop("trx_credit_sn").distinct()
    payers = (ledger.where(debit).groupBy("trans_ser_num")
                    .agg(F.min_by("fk_deposit_accoacc", "entry_ser_num").alias("paying_account")))
    named = agreements.select("cp_agreement_no", F.col("tp_dep_account_no").alias("agreement_account"))
    status = (F.when(F.col("trans_ser_num").isNull(), F.lit("not_credited"))
               .when(F.col("credited_account") == F.col("agreement_account"), F.lit("ok")).otherwise(F.lit("other_account")))
    return (records.join(credited, [*posting, "trx_sn"], "left").join(payers, "trans_ser_num", "left")
                   .join(named, "cp_agreement_no", "left")
                   .select("dias_reference_no", "cp_agreement_no", "trx_date", "trans_ser_num", "entry_ser_num", "paying_account",
                           "credited_account", "agreement_account", "amount", status.alias("status")))


COLLECTION_PAYMENT_TRACE_SQL = """
WITH c AS (SELECT DISTINCT * FROM ol_collection),
k AS (SELECT DISTINCT r.trx_date, r.trx_unit, r.trx_usr, r.trx_sn, f.trans_ser_num, f.entry_ser_num, f.fk_deposit_accoacc, f.entry_amount
  FROM trx_recording r JOIN ledger_entry f ON f.trx_date = r.trx_date AND f.trx_unit = r.trx_unit AND f.trx_usr = r.trx_usr
    AND f.trx_sn = r.trx_credit_sn WHERE f.debit_credit_flag IS DISTINCT FROM '1'),
p AS (SELECT trans_ser_num, arg_min(fk_deposit_accoacc, entry_ser_num) AS payer FROM ledger_entry WHERE debit_credit_flag = '1' GROUP BY 1)
SELECT c.dias_reference_no, c.cp_agreement_no, c.trx_date, k.trans_ser_num, k.entry_ser_num, p.payer AS paying_account,
  k.fk_deposit_accoacc AS credited_account, a.tp_dep_account_no AS agreement_account, k.entry_amount AS amount,
  CASE WHEN k.trans_ser_num IS NULL THEN 'not_credited' WHEN k.fk_deposit_accoacc = a.tp_dep_account_no THEN 'ok' ELSE 'other_account' END AS status
FROM c LEFT JOIN k ON k.trx_date = c.trx_date AND k.trx_unit = c.trx_unit AND k.trx_usr = c.trx_usr AND k.trx_sn = c.trx_usr_sn_gl
LEFT JOIN p ON p.trans_ser_num = k.trans_ser_num LEFT JOIN cp_agreement a ON a.cp_agreement_no = c.cp_agreement_no
"""
