"""Cleaned transactions and account profiles, the inputs that other analyses share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans.activity import FACT_ROWS_SQL
from ledgerlens.plans.warehouse import fact_rows


def canonical_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct transaction, with ``n_copies``, its rows in the log.

    Spaces around types and account names go, and types are put in upper case; rows
    that then agree in all columns (NULL equal to NULL) are copies of one transaction.
    Copies are counted before they are moved, so a much repeated row is no burden.
    """
    clean = {"type": F.upper(F.trim("type")), "name_orig": F.trim("name_orig"), "name_dest": F.trim("name_dest")}
    return (tx.withColumns(clean).groupBy(*schemas.TRANSACTION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies")))


CANONICAL_TRANSACTIONS_SQL = """SELECT step, upper(trim(type, ' ')) AS type, amount, trim(nameOrig, ' ') AS name_orig,
       oldbalanceOrg AS oldbalance_org, newbalanceOrig AS newbalance_orig, trim(nameDest, ' ') AS name_dest,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest, isFraud AS is_fraud,
       isFlaggedFraud AS is_flagged_fraud, count(*) AS n_copies
FROM mobile_txns GROUP BY ALL"""


def account_profiles(tx: DataFrame) -> DataFrame:
    """What each account sent and received, with how many partners, and when.

    Each fact row is read once and gives an entry for either account. Entries are first
    summed up per pair of accounts, so that partners can be counted exactly while an
    account with very many of them is still summed up in parts.
    """
    def entry(account: str, partner: str, sent: bool):
        own = F.col("is_fraud") == 1
        # A row in which an account pays itself is one fraud, not two.
        fraud = own if sent else own & (F.col("name_orig") != F.col("name_dest"))
        return F.struct(F.col(account).alias("account_name"), F.col(partner).alias("partner"),
                        F.lit(sent).alias("sent"), F.coalesce(fraud, F.lit(False)).alias("fraud"))

    entries = fact_rows(tx).select("step", "amount", F.explode(F.array(
        entry("name_orig", "name_dest", True), entry("name_dest", "name_orig", False))).alias("e"))
    pairs = entries.groupBy("e.account_name", "e.partner", "e.sent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.min("step").alias("first_step"),
        F.max("step").alias("last_step"), F.count_if("e.fraud").alias("n_fraud"))
    sent, received = F.col("sent"), ~F.col("sent")
    total = lambda side, column: F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0))
    return pairs.groupBy("account_name").agg(
        total(sent, "n").alias("n_sent"), total(sent, "amount").cast("double").alias("amount_sent"),
        F.count_if(sent).alias("n_payees"),
        total(received, "n").alias("n_received"), total(received, "amount").cast("double").alias("amount_received"),
        F.count_if(received).alias("n_payers"),
        F.min("first_step").cast("int").alias("first_step"), F.max("last_step").cast("int").alias("last_step"),
        F.sum("n_fraud").alias("n_fraud"))


ACCOUNT_PROFILES_SQL = f"""WITH {FACT_ROWS_SQL},
names AS (SELECT nameOrig AS account_name FROM fact UNION SELECT nameDest FROM fact),
s AS (SELECT nameOrig AS account_name, count(*) AS n, sum(amount) AS amount, count(DISTINCT nameDest) AS partners,
             min(step) AS first, max(step) AS last, count(*) FILTER (WHERE isFraud = 1) AS fraud FROM fact GROUP BY 1),
r AS (SELECT nameDest AS account_name, count(*) AS n, sum(amount) AS amount, count(DISTINCT nameOrig) AS partners,
             min(step) AS first, max(step) AS last,
             count(*) FILTER (WHERE isFraud = 1 AND nameOrig <> nameDest) AS fraud FROM fact GROUP BY 1)
SELECT account_name, coalesce(s.n, 0) AS n_sent, coalesce(s.amount, 0) AS amount_sent,
       coalesce(s.partners, 0) AS n_payees, coalesce(r.n, 0) AS n_received,
       coalesce(r.amount, 0) AS amount_received, coalesce(r.partners, 0) AS n_payers,
       least(s.first, r.first) AS first_step, greatest(s.last, r.last) AS last_step,
       coalesce(s.fraud, 0) + coalesce(r.fraud, 0) AS n_fraud
FROM names LEFT JOIN s USING (account_name) LEFT JOIN r USING (account_name)"""
