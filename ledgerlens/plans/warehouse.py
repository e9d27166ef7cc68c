"""Dimensional warehouse: four dimensions and the transaction fact.

The fact keeps every processed transaction whose type, sender and receiver are
known (repeated rows stay separate rows); the dimensions are built from every
processed row. Surrogate ids are dense ranks in natural-key order (see
:mod:`ledgerlens.operators.keys`), so a rebuild from the same input yields the
same tables whatever the input partitioning.

Join strategy: the type and time dimensions are tiny and broadcast after a size
check. The account dimension grows with the fact, so the two account lookups are
shuffle joins, except for the few accounts that alone hold more than an average
partition's share of rows (one merchant can receive a large share of all rows):
those are looked up from a broadcast of their own dimension rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import snake_case_columns
from ledgerlens.functions.simtime import hour_of_day, sim_day, sim_week
from ledgerlens.operators.joins import salted_lookup
from ledgerlens.operators.keys import dense_ids
from ledgerlens.operators.sizing import broadcast_if_small

FACT_KEYS = ("type", "name_orig", "name_dest")
# Distinct transaction types are a handful; above this the general path is used.
TYPE_DIM_SMALL_LIMIT = 10_000


def processed_transactions(raw: DataFrame) -> DataFrame:
    """The landed transaction log with snake-case headers, every row kept."""
    return snake_case_columns(raw)


def fact_rows(tx: DataFrame) -> DataFrame:
    """Processed rows that can enter the fact: type, sender and receiver known."""
    return tx.filter(F.col("type").isNotNull() & F.col("name_orig").isNotNull()
                     & F.col("name_dest").isNotNull())


def log_amount(amount) -> F.Column:
    """ln(1 + amount); NULL when the amount is -1 or less."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > -1, F.log1p(a))


def dim_transaction_type(tx: DataFrame) -> DataFrame:
    """One id per distinct type text (exact; NULL is one value), numbered by name."""
    types = tx.select(F.col("type").alias("transaction_type_name")).distinct()
    dim = dense_ids(types, ["transaction_type_name"], "transaction_type_id",
                    small_limit=TYPE_DIM_SMALL_LIMIT)
    return dim.select(F.col("transaction_type_id").cast("int"), "transaction_type_name")


def dim_account_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Customer"), (2, "Merchant")],
                                 "account_type_id int, type_name string")


def account_names(tx: DataFrame) -> DataFrame:
    """Set union of sender and receiver names from one scan (NULL kept once)."""
    return (tx.select(F.explode(F.array("name_orig", "name_dest")).alias("account_name"))
            .distinct())


def account_type_of(name) -> F.Column:
    """2 (merchant) for names starting with upper-case ``M``, else 1."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.startswith("M"), 2).otherwise(1).cast("int")


def dim_account(tx: DataFrame) -> DataFrame:
    names = account_names(tx)
    dim = dense_ids(names, ["account_name"], "account_id")
    return dim.select("account_id", "account_name",
                      account_type_of("account_name").alias("account_type_id"))


def dim_time(tx: DataFrame) -> DataFrame:
    steps = tx.select("step").filter(F.col("step").isNotNull()).distinct()
    return steps.select(F.col("step").cast("int"), sim_day().alias("sim_day"),
                        sim_week().alias("sim_week"), hour_of_day().alias("hour_of_day"))


def fact_transactions(tx: DataFrame, types: DataFrame, accounts: DataFrame,
                      first_id: int = 1) -> DataFrame:
    """Natural keys swapped for surrogate ids, measures added, ids from ``first_id`` on."""
    rows = dense_ids(fact_rows(tx), schemas.TRANSACTION_COLUMNS, "transaction_id",
                     start=first_id, tiebreak=True)
    type_ids = broadcast_if_small(types.select(
        F.col("transaction_type_name").alias("type"), "transaction_type_id"))
    senders = accounts.select(F.col("account_name").alias("name_orig"),
                              F.col("account_id").alias("sender_account_id"))
    receivers = accounts.select(F.col("account_name").alias("name_dest"),
                                F.col("account_id").alias("receiver_account_id"))
    sent = salted_lookup(rows.join(type_ids, "type"), senders, "name_orig", "transaction_id", rows)
    joined = salted_lookup(sent, receivers, "name_dest", "transaction_id", rows)
    return joined.select(
        "transaction_id", F.col("transaction_type_id").cast("int"), F.col("step").cast("int"),
        "sender_account_id", "receiver_account_id", F.col("amount").cast("double"),
        log_amount("amount").alias("log_amount"),
        (F.col("oldbalance_org") - F.col("newbalance_orig")).alias("balance_drain"),
        F.col("is_fraud").cast("boolean").alias("is_fraud"),
        F.col("is_flagged_fraud").cast("boolean").alias("is_flagged_fraud"),
        F.col("oldbalance_org").alias("old_balance_sender"),
        F.col("newbalance_orig").alias("new_balance_sender"),
        F.col("oldbalance_dest").alias("old_balance_receiver"),
        F.col("newbalance_dest").alias("new_balance_receiver"))


@dataclass
class Warehouse:
    """The five warehouse tables of one build."""
    dim_transaction_type: DataFrame
    dim_account_type: DataFrame
    dim_account: DataFrame
    dim_time: DataFrame
    fact_transactions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.WAREHOUSE_TABLES}


def build_tables(tx: DataFrame) -> Warehouse:
    """All five tables of a build, as plans over the processed transactions."""
    spark = tx.sparkSession
    types = dim_transaction_type(tx)
    accounts = dim_account(tx)
    return Warehouse(
        dim_transaction_type=types,
        dim_account_type=dim_account_type(spark),
        dim_account=accounts,
        dim_time=dim_time(tx),
        fact_transactions=fact_transactions(tx, types, accounts),
    )


def stored_transactions(wh: Warehouse) -> DataFrame:
    """The fact as processed transactions, so that analyses of the log can run on a
    stored build. Accounts appear by their id; ``transaction_id`` comes along."""
    types = broadcast_if_small(wh.dim_transaction_type)
    return wh.fact_transactions.join(types, "transaction_type_id").select(
        "transaction_id", "step", F.col("transaction_type_name").alias("type"), "amount",
        F.col("sender_account_id").cast("string").alias("name_orig"),
        F.col("old_balance_sender").alias("oldbalance_org"),
        F.col("new_balance_sender").alias("newbalance_orig"),
        F.col("receiver_account_id").cast("string").alias("name_dest"),
        F.col("old_balance_receiver").alias("oldbalance_dest"),
        F.col("new_balance_receiver").alias("newbalance_dest"),
        F.col("is_fraud").cast("int").alias("is_fraud"),
        F.col("is_flagged_fraud").cast("int").alias("is_flagged_fraud"))


def with_type_names(df: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``transaction_type_id`` to rows carrying ``transaction_type_name``."""
    return df.join(broadcast_if_small(types), "transaction_type_name")


# SQL statements of the same tables over the landed ``mobile_txns`` table.
DIM_TRANSACTION_TYPE_SQL = """SELECT CAST(row_number() OVER (ORDER BY t NULLS FIRST) AS INTEGER)
       AS transaction_type_id, t AS transaction_type_name
FROM (SELECT DISTINCT type AS t FROM mobile_txns)"""

ACCOUNT_NAMES_SQL = """SELECT nameOrig AS account_name FROM mobile_txns
UNION SELECT nameDest FROM mobile_txns"""

DIM_ACCOUNT_SQL = f"""SELECT row_number() OVER (ORDER BY account_name NULLS FIRST) AS account_id,
       account_name,
       CAST(CASE WHEN starts_with(account_name, 'M') THEN 2 ELSE 1 END AS INTEGER)
           AS account_type_id
FROM ({ACCOUNT_NAMES_SQL})"""

DIM_TIME_SQL = """SELECT step, CAST(floor((step - 1) / 24) + 1 AS INTEGER) AS sim_day,
       CAST(floor((step - 1) / 168) + 1 AS INTEGER) AS sim_week,
       CAST((step - 1) % 24 AS INTEGER) AS hour_of_day
FROM (SELECT DISTINCT step FROM mobile_txns WHERE step IS NOT NULL)"""

FACT_TRANSACTIONS_SQL = f"""WITH f AS (
    SELECT row_number() OVER (ORDER BY step NULLS FIRST, type NULLS FIRST,
               amount NULLS FIRST, nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST,
               newbalanceOrig NULLS FIRST, nameDest NULLS FIRST, oldbalanceDest NULLS FIRST,
               newbalanceDest NULLS FIRST, isFraud NULLS FIRST, isFlaggedFraud NULLS FIRST)
               AS transaction_id, *
    FROM mobile_txns
    WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
t AS ({DIM_TRANSACTION_TYPE_SQL}),
a AS ({DIM_ACCOUNT_SQL})
SELECT f.transaction_id, t.transaction_type_id, f.step, s.account_id AS sender_account_id,
       r.account_id AS receiver_account_id, f.amount,
       CASE WHEN f.amount > -1 THEN ln(f.amount + 1) END AS log_amount,
       f.oldbalanceOrg - f.newbalanceOrig AS balance_drain,
       CAST(f.isFraud AS BOOLEAN) AS is_fraud, CAST(f.isFlaggedFraud AS BOOLEAN) AS is_flagged_fraud,
       f.oldbalanceOrg AS old_balance_sender, f.newbalanceOrig AS new_balance_sender,
       f.oldbalanceDest AS old_balance_receiver, f.newbalanceDest AS new_balance_receiver
FROM f JOIN t ON f.type = t.transaction_type_name
JOIN a s ON f.nameOrig = s.account_name JOIN a r ON f.nameDest = r.account_name"""
