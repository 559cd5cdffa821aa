"""Ledger analytics: balance-chain checks, daily closing balances per account, the collection
channel summary and the channel-side reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.text import balance_after
from banklens.operators.lag import DEFAULT_HOT_FRACTION, DEFAULT_MIN_HOT_ROWS, previous_values
from banklens.plans.statement import narration_code

_ORDER = ["trx_timestamp", "trans_ser_num", "entry_ser_num"]


def ledger_balance_chain_breaks(ledger: DataFrame, *, hot_fraction: float = DEFAULT_HOT_FRACTION,
                                min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> DataFrame:
    """Entries whose opening balance differs from the previous entry's balance after posting.

    The per-account sequence uses the hot-key-splitting lag: a settlement account with millions
    of postings is split into hourly chunks instead of being sorted in one task."""
    f = ledger.withColumn("_after", balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag"))
    chunk = F.date_format("trx_timestamp", "yyyy-MM-dd HH")
    seq = previous_values(f, "fk_deposit_accoacc", _ORDER, ["_after", "prev_acc_balance"], chunk,
                          hot_fraction=hot_fraction, min_hot_rows=min_hot_rows)
    expected = F.col("prev__after")
    return (seq.where(F.col("has_prev") & ~F.col("prev_acc_balance").eqNullSafe(expected))
               .select("fk_deposit_accoacc", "trans_ser_num", "entry_ser_num", "trx_timestamp",
                       "prev_acc_balance", expected.alias("expected_balance"),
                       (F.col("prev_acc_balance") - expected).cast("decimal(18,2)").alias("difference")))


LEDGER_BALANCE_CHAIN_BREAKS_SQL = """
WITH s AS (SELECT *, lag(CASE WHEN debit_credit_flag = '1' THEN prev_acc_balance - entry_amount
  ELSE prev_acc_balance + entry_amount END) OVER (PARTITION BY fk_deposit_accoacc
  ORDER BY trx_timestamp, trans_ser_num, entry_ser_num) AS expected_balance,
  row_number() OVER (PARTITION BY fk_deposit_accoacc ORDER BY trx_timestamp, trans_ser_num, entry_ser_num) AS rn
  FROM ledger_entry)
SELECT fk_deposit_accoacc, trans_ser_num, entry_ser_num, trx_timestamp, prev_acc_balance,
       CAST(expected_balance AS DECIMAL(18,2)) AS expected_balance,
       CAST(prev_acc_balance - expected_balance AS DECIMAL(18,2)) AS difference
FROM s WHERE rn > 1 AND prev_acc_balance IS DISTINCT FROM expected_balance
"""


def account_daily_closing_balance(ledger: DataFrame) -> DataFrame:
    """Per account and posting day: entries, debits, credits and the closing balance.  One hash
    aggregation; ``max_by`` keeps only the running last entry, so a hot account costs no more
    than any other."""
    debit = F.col("debit_credit_flag") == "1"
    zero = F.lit(0).cast("decimal(18,2)")
    return (ledger.groupBy("fk_deposit_accoacc", "trx_date")
                  .agg(F.count(F.lit(1)).alias("entries"),
                       F.coalesce(F.sum(F.when(debit, F.col("entry_amount"))), zero).cast("decimal(18,2)").alias("debits"),
                       F.coalesce(F.sum(F.when(~debit | F.col("debit_credit_flag").isNull(), F.col("entry_amount"))),
                                  zero).cast("decimal(18,2)").alias("credits"),
                       F.max_by(balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag"),
                                F.struct(*_ORDER)).alias("closing_balance")))


ACCOUNT_DAILY_CLOSING_BALANCE_SQL = """
SELECT fk_deposit_accoacc, trx_date, count(*) AS entries,
  CAST(coalesce(sum(entry_amount) FILTER (WHERE debit_credit_flag = '1'), 0) AS DECIMAL(18,2)) AS debits,
  CAST(coalesce(sum(entry_amount) FILTER (WHERE debit_credit_flag IS DISTINCT FROM '1'), 0) AS DECIMAL(18,2)) AS credits,
  CAST(arg_max(CASE WHEN debit_credit_flag = '1' THEN prev_acc_balance - entry_amount
    ELSE prev_acc_balance + entry_amount END, (trx_timestamp, trans_ser_num, entry_ser_num)) AS DECIMAL(18,2)) AS closing_balance
FROM ledger_entry GROUP BY fk_deposit_accoacc, trx_date
"""


def account_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Per account and month: opening and closing balance, entries, debits, credits and the average
    end-of-day balance, from the account's first entry to the ledger's latest day.

    A balance holds until the account's next day with entries.  Each such stretch is cut at month ends
    and weighted by its days, so quiet months get a row without a row for every day."""
    zero = F.lit(0).cast("decimal(18,2)")
    debit = F.coalesce(F.col("debit_credit_flag") == "1", F.lit(False))
    daily = ledger.groupBy("fk_deposit_accoacc", "trx_date").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum(F.when(debit, F.col("entry_amount"))), zero).alias("debits"),
        F.coalesce(F.sum(F.when(~debit, F.col("entry_amount"))), zero).alias("credits"),
        F.min_by("prev_acc_balance", F.struct(*_ORDER)).alias("first_balance"),
        F.max_by(balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag"), F.struct(*_ORDER)).alias("balance"))
    last = ledger.agg(F.max("trx_date").alias("last"))  # one row
    account = Window.partitionBy("fk_deposit_accoacc").orderBy("trx_date")
    stretches = (daily.withColumn("next", F.lead("trx_date").over(account))
                      .withColumn("before", F.coalesce(F.lag("balance").over(account), "first_balance"))
                      .crossJoin(F.broadcast(last)).withColumn("until", F.coalesce(F.date_sub("next", 1), "last")))
    parts = stretches.withColumn("start", F.explode(F.expr("sequence(trunc(trx_date, 'MM'), trunc(until, 'MM'), interval 1 month)")))
    begins = F.col("trx_date") >= F.col("start")  # the stretch begins in this month
    days = F.datediff(F.least("until", F.last_day("start")), F.greatest("trx_date", "start")) + 1
    own = lambda c, none: F.sum(F.when(begins, F.col(c)).otherwise(none))
    return (parts.withColumn("days", days).groupBy("fk_deposit_accoacc", F.date_format("start", "yyyy-MM").alias("month"))
                 .agg(F.min_by(F.when(begins, F.col("before")).otherwise(F.col("balance")), "trx_date").cast("decimal(18,2)").alias("opening_balance"),
                      own("entries", F.lit(0)).alias("entries"), own("debits", zero).cast("decimal(18,2)").alias("debits"),
                      own("credits", zero).cast("decimal(18,2)").alias("credits"),
                      F.max_by("balance", "trx_date").cast("decimal(18,2)").alias("closing_balance"),
                      (F.sum(F.col("balance") * F.col("days")).cast("double") / F.sum("days")).alias("average_balance")))


ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH e AS (SELECT *, CASE WHEN debit_credit_flag = '1' THEN prev_acc_balance - entry_amount
    ELSE prev_acc_balance + entry_amount END AS after, (trx_timestamp, trans_ser_num, entry_ser_num) AS o FROM ledger_entry),
a AS (SELECT fk_deposit_accoacc AS acc, min(trx_date) AS first, arg_min(prev_acc_balance, (trx_date, o)) AS start FROM e GROUP BY acc),
days AS (SELECT acc, start, CAST(unnest(generate_series(first, (SELECT max(trx_date) FROM e), INTERVAL 1 DAY)) AS DATE) AS d FROM a),
closing AS (SELECT fk_deposit_accoacc AS acc, trx_date AS d, arg_max(after, o) AS b, count(*) AS n,
    sum(entry_amount) FILTER (WHERE debit_credit_flag = '1') AS deb, sum(entry_amount) FILTER (WHERE debit_credit_flag IS DISTINCT FROM '1') AS cred
  FROM e GROUP BY acc, d),
full_days AS (SELECT days.*, n, deb, cred, last_value(b IGNORE NULLS) OVER (PARTITION BY days.acc ORDER BY days.d) AS bal
  FROM days LEFT JOIN closing ON closing.acc = days.acc AND closing.d = days.d),
with_before AS (SELECT *, coalesce(lag(bal) OVER (PARTITION BY acc ORDER BY d), start) AS prior FROM full_days)
SELECT acc AS fk_deposit_accoacc, strftime(d, '%Y-%m') AS month, CAST(arg_min(prior, d) AS DECIMAL(18,2)) AS opening_balance,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS entries, CAST(coalesce(sum(deb), 0) AS DECIMAL(18,2)) AS debits,
  CAST(coalesce(sum(cred), 0) AS DECIMAL(18,2)) AS credits, CAST(arg_max(bal, d) AS DECIMAL(18,2)) AS closing_balance,
  CAST(sum(bal) AS DOUBLE) / count(*) AS average_balance FROM with_before GROUP BY acc, month
"""


def _channel_matches(collections: DataFrame, recordings: DataFrame, ledger: DataFrame) -> DataFrame:
    c, r, f = collections, recordings, ledger
    return (c.join(r, (r["trx_date"] == c["trx_date"]) & (r["trx_unit"] == c["trx_unit"]) &
                      (r["trx_usr"] == c["trx_usr"]) & (r["trx_sn"] == c["trx_usr_sn_gl"]))
             .join(f, (f["trx_date"] == r["trx_date"]) & (f["trx_unit"] == r["trx_unit"]) &
                      (f["trx_usr"] == r["trx_usr"]) & (f["trx_sn"] == r["trx_credit_sn"])))


def collection_channel_daily_summary(collections: DataFrame, recordings: DataFrame, ledger: DataFrame,
                                     agreements: DataFrame) -> DataFrame:
    """Per day and agreement: channel collections credited to the agreement's settlement
    account (number and amount)."""
    # no broadcast hint: adaptive execution broadcasts the agreement table when its runtime
    # size allows and falls back to a shuffled join otherwise
    a = agreements.select("cp_agreement_no", "tp_dep_account_no")
    c = collections.join(a, "cp_agreement_no")
    m = _channel_matches(c, recordings, ledger).where(F.col("fk_deposit_accoacc") == F.col("tp_dep_account_no"))
    return (m.groupBy(c["trx_date"].alias("trx_date"), c["cp_agreement_no"].alias("cp_agreement_no"))
             .agg(F.count(F.lit(1)).alias("collections"),
                  F.sum("entry_amount").cast("decimal(18,2)").alias("amount"))
             .withColumn("narration", narration_code())
             .select("trx_date", "cp_agreement_no", "narration", "collections", "amount"))


COLLECTION_CHANNEL_DAILY_SUMMARY_SQL = """
SELECT c.trx_date, c.cp_agreement_no,
  CASE WHEN c.cp_agreement_no = 61 THEN 'E' WHEN c.cp_agreement_no = 10084 THEN 'I' ELSE 'M' END AS narration,
  count(*) AS collections, CAST(sum(f.entry_amount) AS DECIMAL(18,2)) AS amount
FROM ol_collection c JOIN cp_agreement a ON a.cp_agreement_no = c.cp_agreement_no
JOIN trx_recording r ON r.trx_date = c.trx_date AND r.trx_unit = c.trx_unit AND r.trx_usr = c.trx_usr
  AND r.trx_sn = c.trx_usr_sn_gl
JOIN ledger_entry f ON f.trx_date = r.trx_date AND f.trx_unit = r.trx_unit AND f.trx_usr = r.trx_usr
  AND f.trx_sn = r.trx_credit_sn AND f.fk_deposit_accoacc = a.tp_dep_account_no
GROUP BY c.trx_date, c.cp_agreement_no
"""


def collections_without_posting(collections: DataFrame, recordings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct collection records with no recording ('no_recording') or whose recordings have no
    ledger posting ('no_posting').  Semi and anti joins only: no row multiplication."""
    c = collections.dropDuplicates()
    r, f = recordings, ledger
    rec_key = (r["trx_date"] == c["trx_date"]) & (r["trx_unit"] == c["trx_unit"]) & \
              (r["trx_usr"] == c["trx_usr"]) & (r["trx_sn"] == c["trx_usr_sn_gl"])
    posted = r.join(f, (f["trx_date"] == r["trx_date"]) & (f["trx_unit"] == r["trx_unit"]) &
                       (f["trx_usr"] == r["trx_usr"]) & (f["trx_sn"] == r["trx_credit_sn"]), "left_semi")
    post_key = (posted["trx_date"] == c["trx_date"]) & (posted["trx_unit"] == c["trx_unit"]) & \
               (posted["trx_usr"] == c["trx_usr"]) & (posted["trx_sn"] == c["trx_usr_sn_gl"])
    no_rec = c.join(r, rec_key, "left_anti").withColumn("reason", F.lit("no_recording"))
    no_post = (c.join(r, rec_key, "left_semi").join(posted, post_key, "left_anti")
                .withColumn("reason", F.lit("no_posting")))
    cols = ["dias_reference_no", "cp_agreement_no", "trx_date", "trx_unit", "trx_usr", "trx_usr_sn_gl", "reason"]
    return no_rec.select(*cols).unionByName(no_post.select(*cols))


COLLECTIONS_WITHOUT_POSTING_SQL = """
WITH c AS (SELECT DISTINCT * FROM ol_collection),
rec AS (SELECT c.*, EXISTS (SELECT 1 FROM trx_recording r WHERE r.trx_date = c.trx_date AND r.trx_unit = c.trx_unit
    AND r.trx_usr = c.trx_usr AND r.trx_sn = c.trx_usr_sn_gl) AS has_rec,
  EXISTS (SELECT 1 FROM trx_recording r JOIN ledger_entry f ON f.trx_date = r.trx_date AND f.trx_unit = r.trx_unit
    AND f.trx_usr = r.trx_usr AND f.trx_sn = r.trx_credit_sn WHERE r.trx_date = c.trx_date AND r.trx_unit = c.trx_unit
    AND r.trx_usr = c.trx_usr AND r.trx_sn = c.trx_usr_sn_gl) AS has_post FROM c)
SELECT dias_reference_no, cp_agreement_no, trx_date, trx_unit, trx_usr, trx_usr_sn_gl,
  CASE WHEN NOT has_rec THEN 'no_recording' ELSE 'no_posting' END AS reason
FROM rec WHERE NOT has_rec OR NOT has_post
"""
