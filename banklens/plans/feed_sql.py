"""SQL building blocks shared by the reference SQL of the feed jobs: the feed with its parsed
date ``d``, month ``m``, weekday ``wd`` (0 = Monday) and hour ``h``, as a common table ``t``."""

# a real calendar date written yyyy-MM-dd, else null
REAL_DATE_SQL = ("CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END")
# the hour before the first ':' when one or two digits in 0-23, else null
HOUR_SQL = ("CASE WHEN regexp_full_match(split_part(transaction_time, ':', 1), '[0-9]{1,2}') "
            "AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 "
            "THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END")
VALID_TIME_SQL = ("coalesce(regexp_full_match(transaction_time, "
                  "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)")

FEED_CTE = (
    "WITH t0 AS (SELECT *, " + REAL_DATE_SQL + " AS d, " + HOUR_SQL + " AS h FROM bank_txn), "
    "t AS (SELECT *, strftime(d, '%Y-%m') AS m, CAST(isodow(d) - 1 AS INTEGER) AS wd FROM t0)"
)

# the feed with each line's balance change from the customer's previous line
BALANCE_CTE = FEED_CTE + (
    ", b AS (SELECT *, CASE WHEN customer_id IS NULL THEN 0.0 ELSE coalesce(cust_account_balance - "
    "lag(cust_account_balance) OVER (PARTITION BY customer_id ORDER BY d NULLS FIRST, "
    "transaction_time NULLS FIRST, transaction_id NULLS FIRST, cust_account_balance NULLS FIRST), 0.0) "
    "END AS chg FROM t)"
)

# per customer totals and the high-value threshold over them
CUSTOMER_CTE = FEED_CTE + (
    ", cs AS (SELECT customer_id, count(transaction_id) AS total_transactions, "
    "coalesce(sum(transaction_amount), 0.0) AS total_amount, avg(transaction_amount) AS avg_amount, "
    "max(d) AS last_d FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id), "
    "thr AS (SELECT quantile_cont(total_amount, 0.8) AS q FROM cs)"
)
