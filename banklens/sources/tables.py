"""Fixed schemas and readers for every table the jobs read.

Reading with a declared schema (instead of inferring one) keeps column types stable from run to
run, lets Spark prune columns and push filters into the Parquet scan, and makes a feed whose
types drift fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # raw transaction feed, one line per customer transaction; dates and times arrive as text
    "bank_txn": _schema(
        ("transaction_id", _S), ("customer_id", _S), ("cust_location", _S),
        ("cust_account_balance", _D), ("transaction_date", _S), ("transaction_time", _S),
        ("transaction_amount", _D), ("cust_age", _I), ("loaded_at", _TS)),
    "staff_roster": _schema(
        ("emp_number", _S), ("rank", _S), ("gender", _S), ("location", _S), ("designation", _S),
        ("loc_name", _S), ("age", _D), ("date_joined", _DATE), ("date_joined_group", _DATE),
        ("employment_type", _S), ("sections", _S)),
    "deposit_account": _schema(("account_number", _L), ("fk_currencyid_curr", _I)),
    "profits_account": _schema(
        ("account_number", _S), ("dep_acc_number", _L), ("secondary_acc", _S), ("cust_id", _L)),
    "bank_customer": _schema(("cust_id", _L), ("surname", _S)),
    "currency_code": _schema(("id_currency", _I), ("short_descr", _S)),
    "cp_agreement": _schema(("cp_agreement_no", _L), ("tp_dep_account_no", _L)),
    "bank_parameters": _schema(("bank_name", _S)),
    "ledger_entry": _schema(
        ("fk_deposit_accoacc", _L), ("trans_ser_num", _L), ("entry_ser_num", _I), ("trx_date", _DATE),
        ("trx_unit", _I), ("trx_usr", _S), ("trx_sn", _I), ("value_date", _DATE),
        ("trx_timestamp", _TS), ("prev_acc_balance", _MONEY), ("entry_amount", _MONEY),
        ("debit_credit_flag", _S), ("reverse_flag", _S), ("cheque_number", _L),
        ("id_transact", _I), ("id_justific", _I), ("entry_comments", _S), ("comments1", _S),
        ("comments2", _S), ("comments3", _S), ("comments4", _S)),
    "trx_recording": _schema(
        ("trx_date", _DATE), ("trx_unit", _I), ("trx_usr", _S), ("trx_credit_sn", _I), ("trx_sn", _I)),
    "ol_collection": _schema(
        ("dias_reference_no", _S), ("cp_agreement_no", _L), ("orig_ref_no", _S), ("trx_date", _DATE),
        ("trx_unit", _I), ("trx_usr", _S), ("trx_usr_sn_gl", _I)),
}

# the nine columns of the raw feed, in file order
TXN_COLUMNS = [f.name for f in SCHEMAS["bank_txn"].fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` (``<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}
