"""Networks of deposit accounts for the monitoring desk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.operators.components import connected_components

MIN_TRANSFERS = 2


def _owner_links(accounts: DataFrame, display_accounts: DataFrame) -> DataFrame:
    """Every account of an owner linked to the owner's smallest account."""
    owned = (display_accounts.where(F.col("cust_id").isNotNull())
             .select("cust_id", F.col("dep_acc_number").alias("b")).distinct()
             .join(accounts.select(F.col("account_number").alias("b")), "b", "left_semi"))
    return owned.join(owned.groupBy("cust_id").agg(F.min("b").alias("a")), "cust_id").select("a", "b").where("a != b")


def _transfer_links(accounts: DataFrame, ledger: DataFrame, settlement: DataFrame, min_transfers: int) -> DataFrame:
    """Pairs of accounts with at least ``min_transfers`` transactions that debit one and credit the other.

    Settlement accounts, which take part in a large share of all transactions, leave before the legs meet."""
    legs = (ledger.select("trans_ser_num", F.col("fk_deposit_accoacc").alias("account"),
                          F.coalesce(F.col("debit_credit_flag") == "1", F.lit(False)).alias("debit"))
                  .join(settlement, F.col("account") == F.col("settlement_account"), "left_anti"))
    paid = legs.where("debit").select("trans_ser_num", F.col("account").alias("_from"))
    received = legs.where("NOT debit").select("trans_ser_num", F.col("account").alias("_to"))
    pairs = (paid.join(received, "trans_ser_num").where("_from != _to")
                 .select("trans_ser_num", F.least("_from", "_to").alias("a"), F.greatest("_from", "_to").alias("b")).distinct()
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("transfers")).where(F.col("transfers") >= min_transfers))
    for end in ("a", "b"):
        pairs = pairs.join(accounts.select(F.col("account_number").alias(end)), end, "left_semi")
    return pairs.select("a", "b")


def related_account_groups(deposit_accounts: DataFrame, display_accounts: DataFrame, ledger: DataFrame,
                           agreements: DataFrame, min_transfers: int = MIN_TRANSFERS) -> DataFrame:
    """Every deposit account with its group: accounts tied by a common owner or by repeated transfers,
    directly or through others.

    ``group_id`` is the smallest account of the group, ``group_accounts`` their number; an account without
    ties is a group of one.  Settlement accounts of the collection agreements belong to no group and tie
    nobody together."""
    settlement = agreements.where(F.col("tp_dep_account_no").isNotNull()).select(F.col("tp_dep_account_no").alias("settlement_account"))
    accounts = (deposit_accounts.where(F.col("account_number").isNotNull()).select("account_number").distinct()
                .join(settlement, F.col("account_number") == F.col("settlement_account"), "left_anti"))
    links = _owner_links(accounts, display_accounts).union(_transfer_links(accounts, ledger, settlement, min_transfers))
    found = connected_components(links)
    grouped = (accounts.join(found, F.col("account_number") == F.col("node"), "left")
                       .select("account_number", F.coalesce("component", "account_number").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"))
    return grouped.join(sizes, "group_id").select("account_number", "group_id", "group_accounts")
