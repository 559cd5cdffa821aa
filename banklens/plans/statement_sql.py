"""Reference SQL for the statement's ledger listing, closing balance and day extract.  The statement
itself is tested against rows written out by hand."""

from banklens.plans.statement import DEFAULT_ACCOUNT, DEFAULT_DAY

_LISTING = f"""
SELECT e.trx_sn AS sn, e.trans_ser_num, e.trx_unit AS unit, strftime(e.trx_date, '%d %b %Y') AS transactiondate, e.trx_timestamp, e.trx_usr AS userid,
  e.id_transact AS transactions, e.id_justific AS justification, e.entry_amount AS entryamount,
  CAST(e.prev_acc_balance + e.entry_amount * if(e.debit_credit_flag = '1', -1, 1) AS DECIMAL(18,2)) AS balance,
  if(e.debit_credit_flag = '1', 'D', 'C') AS drcr, e.cheque_number AS chequeno,
  array_to_string(list_transform([e.entry_comments, e.comments1, e.comments2, e.comments3, e.comments4], lambda x: coalesce(x, '')), ' ') AS comments
FROM profits_account shown JOIN ledger_entry e ON e.fk_deposit_accoacc = shown.dep_acc_number
WHERE shown.account_number = '{DEFAULT_ACCOUNT}' AND e.trx_date = DATE '{DEFAULT_DAY}'"""

STATEMENT_ACCOUNT_LEDGER_SQL = _LISTING

STATEMENT_CLOSING_BALANCE_SQL = f"""
SELECT arg_max(balance, (trx_timestamp, trans_ser_num)) AS closing_balance FROM ({_LISTING})"""

CORE_BANKING_DAY_EXTRACT_SQL = f"SELECT * FROM ledger_entry WHERE trx_date = DATE '{DEFAULT_DAY}'"
