"""Transaction activity: volumes, amounts and busy accounts over simulated time.

Every analysis aggregates first and attaches the small type dimension afterwards,
so the only large work is one scan and one partial/final hash aggregation per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.simtime import sim_day
from ledgerlens.operators.percentiles import approx_percentiles
from ledgerlens.operators.ranking import top_k_with_ties
from ledgerlens.plans.warehouse import dim_transaction_type, fact_rows, with_type_names
from ledgerlens.session import materialize

AMOUNT_TYPES = ("TRANSFER", "CASH_OUT")

# Shared SQL building blocks over the landed ``mobile_txns`` table.
FACT_ROWS_SQL = """fact AS (
    SELECT *, CAST(floor((step - 1) / 24) + 1 AS INTEGER) AS sim_day
    FROM mobile_txns
    WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL)"""
TYPE_IDS_SQL = """types AS (
    SELECT CAST(row_number() OVER (ORDER BY t NULLS FIRST) AS INTEGER) AS transaction_type_id,
           t AS transaction_type_name
    FROM (SELECT DISTINCT type AS t FROM mobile_txns))"""


def totals_by_type(tx: DataFrame, keys: dict[str, Column], totals: dict[str, Column]) -> DataFrame:
    """``totals`` of the fact rows per type and ``keys``, with type names and ids.

    Ids number the types of all rows, also of those that are no fact rows. So all rows
    are grouped, the two kinds apart, in one scan of the log; the groups are stored,
    and ids and totals are both taken from them.
    """
    is_fact = F.col("type").isNotNull() & F.col("name_orig").isNotNull() & F.col("name_dest").isNotNull()
    groups = materialize(
        tx.groupBy(F.col("type").alias("type"), is_fact.alias("_fact"), *[c.alias(k) for k, c in keys.items()])
        .agg(*[c.alias(k) for k, c in totals.items()]))
    return with_type_names(groups.filter("_fact").withColumnRenamed("type", "transaction_type_name").drop("_fact"),
                           dim_transaction_type(groups))


def daily_volume(tx: DataFrame) -> DataFrame:
    agg = totals_by_type(tx, {"sim_day": sim_day()}, {"volume": F.count(F.lit(1))})
    return agg.select("sim_day", "transaction_type_id", "transaction_type_name",
                                  "volume")


DAILY_VOLUME_SQL = f"""WITH {FACT_ROWS_SQL}, {TYPE_IDS_SQL}
SELECT f.sim_day, t.transaction_type_id, f.type AS transaction_type_name, count(*) AS volume
FROM fact f JOIN types t ON f.type = t.transaction_type_name
GROUP BY f.sim_day, t.transaction_type_id, f.type"""


def daily_fraud(tx: DataFrame) -> DataFrame:
    return (fact_rows(tx).filter(F.col("is_fraud") == 1)
            .groupBy(sim_day().alias("sim_day")).agg(F.count(F.lit(1)).alias("fraud_count")))


DAILY_FRAUD_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT sim_day, count(*) AS fraud_count FROM fact WHERE isFraud = 1 GROUP BY sim_day"""


def daily_mean_amount(tx: DataFrame) -> DataFrame:
    agg = totals_by_type(tx, {"sim_day": sim_day()}, {"mean_amount": F.avg("amount")})
    return agg.select("sim_day", "transaction_type_id", "transaction_type_name",
                                  "mean_amount")


DAILY_MEAN_AMOUNT_SQL = f"""WITH {FACT_ROWS_SQL}, {TYPE_IDS_SQL}
SELECT f.sim_day, t.transaction_type_id, f.type AS transaction_type_name,
       avg(f.amount) AS mean_amount
FROM fact f JOIN types t ON f.type = t.transaction_type_name
GROUP BY f.sim_day, t.transaction_type_id, f.type"""


def monthly_volume(tx: DataFrame, whole_months: bool = False) -> DataFrame:
    """Sum and count per type and 'month' bucket.

    By default the bucket is ``sim_day / 30`` as a fraction, so every day is its
    own bucket (day 30 gives 1.0); ``whole_months=True`` uses
    ``floor((sim_day - 1) / 30) + 1`` instead.
    """
    day = sim_day()
    bucket = (F.floor((day - 1) / 30) + 1).cast("double") if whole_months else day / 30.0
    agg = totals_by_type(tx, {"sim_month": bucket},
                         {"total_amount": F.sum("amount"), "transaction_count": F.count(F.lit(1))})
    return agg.select("transaction_type_id", "transaction_type_name", "sim_month",
                                  "total_amount", "transaction_count")


MONTHLY_VOLUME_SQL = f"""WITH {FACT_ROWS_SQL}, {TYPE_IDS_SQL}
SELECT t.transaction_type_id, f.type AS transaction_type_name,
       CAST(f.sim_day AS DOUBLE) / 30 AS sim_month,
       sum(f.amount) AS total_amount, count(*) AS transaction_count
FROM fact f JOIN types t ON f.type = t.transaction_type_name
GROUP BY t.transaction_type_id, f.type, CAST(f.sim_day AS DOUBLE) / 30"""


def step_type_totals(tx: DataFrame) -> DataFrame:
    agg = totals_by_type(tx, {"step": F.col("step")},
                         {"transaction_count": F.count(F.lit(1)), "total_amount": F.sum("amount")})
    return agg.select(sim_day().alias("sim_day"), "step", "transaction_type_id",
                                  "transaction_type_name", "transaction_count", "total_amount")


STEP_TYPE_TOTALS_SQL = f"""WITH {FACT_ROWS_SQL}, {TYPE_IDS_SQL}
SELECT f.sim_day, f.step, t.transaction_type_id, f.type AS transaction_type_name,
       count(*) AS transaction_count, sum(f.amount) AS total_amount
FROM fact f JOIN types t ON f.type = t.transaction_type_name
GROUP BY f.sim_day, f.step, t.transaction_type_id, f.type"""


def amounts_by_type(tx: DataFrame, types=AMOUNT_TYPES) -> DataFrame:
    """Row-level amounts of the given exact type texts."""
    return (fact_rows(tx).filter(F.col("type").isin(*types))
            .select(F.col("type").alias("transaction_type"), "amount"))


AMOUNTS_BY_TYPE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT type AS transaction_type, amount FROM fact WHERE type IN ('TRANSFER', 'CASH_OUT')"""


def top_receivers(tx: DataFrame, k: int = 10) -> DataFrame:
    per_receiver = (fact_rows(tx).groupBy("name_dest")
                    .agg(F.count(F.lit(1)).alias("n_received"),
                         F.sum("amount").alias("total_amount")))
    return top_k_with_ties(per_receiver, "n_received", k, "receiver_rank").select(
        "name_dest", "n_received", "total_amount", "receiver_rank")


TOP_RECEIVERS_SQL = f"""WITH {FACT_ROWS_SQL},
per AS (SELECT nameDest AS name_dest, count(*) AS n_received, sum(amount) AS total_amount
        FROM fact GROUP BY nameDest),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY n_received DESC) AS INTEGER) AS receiver_rank
           FROM per)
SELECT * FROM ranked WHERE receiver_rank <= 10"""


def account_daily_activity(tx: DataFrame) -> DataFrame:
    """Per sender and simulated day: count, amount, distinct receivers, frauds."""
    return (fact_rows(tx).groupBy("name_orig", sim_day().alias("sim_day"))
            .agg(F.count(F.lit(1)).alias("n_sent"), F.sum("amount").alias("amount_sent"),
                 F.countDistinct("name_dest").alias("n_receivers"),
                 F.count_if(F.col("is_fraud") == 1).alias("n_fraud")))


ACCOUNT_DAILY_ACTIVITY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT nameOrig AS name_orig, sim_day, count(*) AS n_sent, sum(amount) AS amount_sent,
       count(DISTINCT nameDest) AS n_receivers, CAST(count(CASE WHEN isFraud = 1 THEN 1 END) AS BIGINT) AS n_fraud
FROM fact GROUP BY nameOrig, sim_day"""


def rolling_fraud_rate(tx: DataFrame, hours: int = 24) -> DataFrame:
    """Fraud rate per type over the trailing ``hours`` steps at each active step.

    Rows are first reduced to one row per type and step, so each window
    partition holds at most one row per step of a type.
    """
    per_step = (fact_rows(tx).groupBy(F.col("type").alias("transaction_type_name"), "step")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(F.col("is_fraud") == 1).alias("_f"),
                     F.count("is_fraud").alias("_l")))
    w = (Window.partitionBy("transaction_type_name").orderBy("step")
         .rangeBetween(-(hours - 1), 0))
    return per_step.select(
        "transaction_type_name", F.col("step").cast("int"),
        F.sum("_n").over(w).alias("n_window"), F.sum("_f").over(w).alias("fraud_window"),
        F.try_divide(F.sum("_f").over(w).cast("double"), F.sum("_l").over(w)).alias("fraud_rate"))


ROLLING_FRAUD_RATE_SQL = f"""WITH {FACT_ROWS_SQL},
per AS (SELECT type AS transaction_type_name, step, count(*) AS n,
               count(CASE WHEN isFraud = 1 THEN 1 END) AS f, count(isFraud) AS l
        FROM fact GROUP BY type, step)
SELECT transaction_type_name, step,
       CAST(sum(n) OVER w AS BIGINT) AS n_window, CAST(sum(f) OVER w AS BIGINT) AS fraud_window,
       CAST(sum(f) OVER w AS DOUBLE) / nullif(sum(l) OVER w, 0) AS fraud_rate
FROM per
WINDOW w AS (PARTITION BY transaction_type_name ORDER BY step
             RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)"""


def approx_distinct_senders_by_day(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day (relative sd ``rsd``)."""
    return (fact_rows(tx).groupBy(sim_day().alias("sim_day"))
            .agg(F.approx_count_distinct("name_orig", rsd).cast("double")
                 .alias("distinct_senders")))


def approx_amount_quantiles_by_type(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles and p99 of amount per type; rank error at most n/accuracy."""
    rows = fact_rows(tx).withColumnRenamed("type", "transaction_type")
    return approx_percentiles(
        rows, "amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
        ["transaction_type"], accuracy=accuracy)
