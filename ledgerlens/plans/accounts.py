"""Account-level analytics: money paths, transfer rings and where money pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.bandjoin import band_join
from ledgerlens.operators.graph import connected_components, pagerank
from ledgerlens.operators.ordered import with_earlier
from ledgerlens.plans.activity import FACT_ROWS_SQL
from ledgerlens.plans.warehouse import fact_rows
from ledgerlens.session import materialize

CHAIN_WINDOW = 24


def transfer_cashout_chains(tx: DataFrame, window: int = CHAIN_WINDOW) -> DataFrame:
    """Every (TRANSFER t, CASH_OUT c) with c sent by t's receiver within ``window`` steps."""
    rows = fact_rows(tx)
    t = rows.filter(F.col("type") == "TRANSFER").select(
        F.col("name_dest").alias("mule"), F.col("step").alias("transfer_step"),
        F.col("amount").alias("transfer_amount"), F.col("is_fraud").alias("_tf"))
    c = rows.filter(F.col("type") == "CASH_OUT").select(
        F.col("name_orig").alias("_casher"), F.col("step").alias("cashout_step"),
        F.col("amount").alias("cashout_amount"), F.col("is_fraud").alias("_cf"))
    pairs = band_join(t, c, "mule", "_casher", "transfer_step", "cashout_step", window)
    return pairs.select(
        "mule", F.col("transfer_step").cast("int"), F.col("cashout_step").cast("int"),
        "transfer_amount", "cashout_amount",
        (F.col("transfer_amount") == F.col("cashout_amount")).alias("same_amount"),
        # NULL as soon as one label is missing, also next to a 0.
        F.when(F.col("_tf").isNotNull() & F.col("_cf").isNotNull(),
               (F.col("_tf") == 1) & (F.col("_cf") == 1)).alias("both_fraud"))


TRANSFER_CASHOUT_CHAINS_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT t.nameDest AS mule, t.step AS transfer_step, c.step AS cashout_step,
       t.amount AS transfer_amount, c.amount AS cashout_amount,
       t.amount = c.amount AS same_amount, 
       CASE WHEN t.isFraud IS NOT NULL AND c.isFraud IS NOT NULL
            THEN t.isFraud = 1 AND c.isFraud = 1 END AS both_fraud
FROM fact t JOIN fact c ON c.nameOrig = t.nameDest AND c.step BETWEEN t.step AND t.step + 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'"""


def mule_accounts(tx: DataFrame, window: int = 3) -> DataFrame:
    """Accounts that cash out an amount within ``window`` steps of receiving it.

    Counts every pair of such a TRANSFER and CASH_OUT. Rows of one account, amount
    and step are counted before the join, so repeated rows never multiply in it.
    """
    rows = fact_rows(tx)

    def moves(kind: str, account: str, step: str, number: str) -> DataFrame:
        return (rows.filter(F.col("type") == kind)
                .groupBy(F.col(account).alias("account_name"), "amount", F.col("step").alias(step))
                .agg(F.count(F.lit(1)).alias(number)))

    received = moves("TRANSFER", "name_dest", "received", "n_in")
    paid = moves("CASH_OUT", "name_orig", "paid", "n_out")
    return (received.join(paid, ["account_name", "amount"])
            .filter(F.col("paid").between(F.col("received"), F.col("received") + window))
            .groupBy("account_name").agg(F.sum(F.col("n_in") * F.col("n_out")).alias("n_chains")))


MULE_ACCOUNTS_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT t.nameDest AS account_name, count(*) AS n_chains
FROM fact t JOIN fact c ON c.nameOrig = t.nameDest AND c.amount = t.amount
     AND c.step BETWEEN t.step AND t.step + 3
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' GROUP BY 1"""


def account_components(tx: DataFrame) -> DataFrame:
    """Accounts linked by exact-``TRANSFER`` rows, grouped into components.

    The sizes are stored before they are joined back, so that adaptive execution can
    split the accounts of a giant component over several tasks.
    """
    edges = (fact_rows(tx).filter(F.col("type") == "TRANSFER")
             .select(F.col("name_orig").alias("src"), F.col("name_dest").alias("dst")))
    labels = materialize(connected_components(edges))
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "component").select(
        F.col("node").alias("account_name"), "component", "component_size")


def receiver_pagerank(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over distinct who-pays-whom edges of the fact rows."""
    rows = fact_rows(tx)
    edges = rows.select(F.col("name_orig").alias("src"), F.col("name_dest").alias("dst")).distinct()
    nodes = rows.select(F.explode(F.array("name_orig", "name_dest")).alias("node")).distinct()
    return pagerank(edges, nodes, damping=damping).select(
        F.col("node").alias("account_name"), "rank")


def receiver_pagerank_weighted(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank in which accounts pass on their rank in proportion to what they paid.

    Amounts of 0 or less link nobody, but their accounts still have a rank.
    """
    rows = fact_rows(tx)
    edges = (rows.filter(F.col("amount") > 0)
             .groupBy(F.col("name_orig").alias("src"), F.col("name_dest").alias("dst"))
             .agg(F.sum("amount").alias("paid")))
    nodes = rows.select(F.explode(F.array("name_orig", "name_dest")).alias("node")).distinct()
    return pagerank(edges, nodes, damping=damping, weight="paid").select(F.col("node").alias("account_name"), "rank")


def account_balance_continuity(tx: DataFrame, tol: float = 0.01, partitions: int | None = None) -> DataFrame:
    """(account_name, n_links, n_broken, max_gap): do balances carry over between steps?

    A link is a pair of successive steps of an account. Entries of one step have no order,
    so its gap is the smallest difference between any closing balance of the earlier step
    and any opening balance of the later one. In value order the closest closing balance
    is a neighbour, so no pairs are formed, and a busy account spreads over partitions.
    """
    entry = lambda name, opening, closing: F.struct(
        F.col(name).alias("account_name"), "step", F.col(opening).cast("double").alias("opening"),
        F.col(closing).cast("double").alias("closing"))
    entries = fact_rows(tx).select(F.inline(F.array(
        entry("name_orig", "oldbalance_org", "newbalance_orig"),
        entry("name_dest", "oldbalance_dest", "newbalance_dest"))))
    by_step = Window.partitionBy("account_name").orderBy("step")  # one row per simulated hour at most
    steps = materialize(entries.select("account_name", "step").distinct().select(
        "account_name", "step", F.lead("step").over(by_step).alias("_next"),
        F.lag("step").over(by_step).isNotNull().alias("_follows"))
        .filter(F.col("_next").isNotNull() | F.col("_follows")))
    none = F.lit(None).cast("double")
    ends = entries.join(steps, ["account_name", "step"]).select("account_name", F.inline(F.array(
        F.struct(F.col("_next").alias("link"), F.col("closing").alias("value"), F.col("closing"), none.alias("opening")),
        F.struct(F.when(F.col("_follows"), F.col("step")).alias("link"), F.col("opening").alias("value"),
                 none.alias("closing"), F.col("opening"))))).filter(F.col("link").isNotNull())
    values = ends.groupBy("account_name", "link", "value").agg(F.max("closing").alias("closing"),
                                                               F.max("opening").alias("opening"))
    near = with_earlier(values, ["account_name", "link"], "value",
                        {"closed": ("max", "closing"), "opened": ("max", "opening")}, partitions)
    gap = F.least(F.abs(F.col("opening") - F.col("closing")), F.col("opening") - F.col("closed"),
                  F.col("closing") - F.col("opened"))
    return (near.groupBy("account_name", "link").agg(F.min(gap).alias("gap")).groupBy("account_name")
            .agg(F.count(F.lit(1)).alias("n_links"), F.count_if(F.col("gap") > tol).alias("n_broken"),
                 F.max("gap").alias("max_gap")))


ACCOUNT_BALANCE_CONTINUITY_SQL = f"""WITH {FACT_ROWS_SQL},
e AS (SELECT nameOrig AS account_name, step, oldbalanceOrg AS opening, newbalanceOrig AS closing FROM fact
      UNION ALL SELECT nameDest, step, oldbalanceDest, newbalanceDest FROM fact),
s AS (SELECT *, lead(step) OVER (PARTITION BY account_name ORDER BY step) AS later
      FROM (SELECT DISTINCT account_name, step FROM e)),
g AS (SELECT s.account_name, s.step, min(abs(b.opening - a.closing)) AS gap
      FROM s JOIN e a ON a.account_name = s.account_name AND a.step = s.step
      JOIN e b ON b.account_name = s.account_name AND b.step = s.later GROUP BY ALL)
SELECT account_name, count(*) AS n_links, count(*) FILTER (WHERE gap > 0.01) AS n_broken, max(gap) AS max_gap
FROM g GROUP BY account_name"""
