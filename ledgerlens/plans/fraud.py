"""Fraud rates, amount statistics by class and balance-drain tail risk.

Sender balance drain is ``oldbalance_org - newbalance_orig`` (the warehouse
measure). Rates are fractions where the fraud-by-type view reports them and
percentages in the summary metrics, as each consumer expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.keys import dense_ids
from ledgerlens.operators.ordered import with_earlier
from ledgerlens.operators.percentiles import approx_percentiles, exact_percentiles
from ledgerlens.functions.simtime import hour_of_day
from ledgerlens.plans.activity import FACT_ROWS_SQL, TYPE_IDS_SQL, totals_by_type
from ledgerlens.plans.warehouse import fact_rows

TAIL_PROBS = {"p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}
CLASS_PROBS = {"median_amount": 0.5, "p95": 0.95}


def balance_drain(drain: str = "balance_change") -> F.Column:
    """What left the sender's balance: all of it (``balance_change``, the measure of the
    warehouse) or only what the amount does not explain (``residual``)."""
    change = F.col("oldbalance_org") - F.col("newbalance_orig")
    return {"balance_change": change, "residual": change - F.col("amount")}[drain]


def fraud_class(label="is_fraud") -> F.Column:
    """``'fraud'`` for label 1, ``'non_fraud'`` for 0, NULL otherwise."""
    c = F.col(label)
    return F.when(c == 1, "fraud").when(c == 0, "non_fraud")


def fraud_by_type(tx: DataFrame) -> DataFrame:
    out = totals_by_type(tx, {}, {"total_count": F.count(F.lit(1)),
                                  "fraud_count": F.count_if(F.col("is_fraud") == 1)})
    return out.select("transaction_type_id", "transaction_type_name", "total_count",
                      "fraud_count",
                      (F.col("fraud_count") / F.col("total_count")).alias("fraud_rate"))


FRAUD_BY_TYPE_SQL = f"""WITH {FACT_ROWS_SQL}, {TYPE_IDS_SQL}
SELECT t.transaction_type_id, f.type AS transaction_type_name, count(*) AS total_count,
       CAST(count(CASE WHEN f.isFraud = 1 THEN 1 END) AS BIGINT) AS fraud_count,
       count(CASE WHEN f.isFraud = 1 THEN 1 END) / count(*) AS fraud_rate
FROM fact f JOIN types t ON f.type = t.transaction_type_name
GROUP BY t.transaction_type_id, f.type"""


def fraud_detail(tx: DataFrame) -> DataFrame:
    """Row-level input of the fraud summary.

    ``transaction_type`` is the type text of the row's type id; every fact type
    has a dimension row, so it equals the row's type.
    """
    return fact_rows(tx).select(
        F.col("is_fraud").cast("boolean").alias("is_fraud"),
        F.col("type").alias("transaction_type"), "amount",
        F.col("newbalance_orig").alias("new_balance_orig"),
        F.col("newbalance_dest").alias("new_balance_dest"))


FRAUD_DETAIL_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(isFraud AS BOOLEAN) AS is_fraud, type AS transaction_type, amount,
       newbalanceOrig AS new_balance_orig, newbalanceDest AS new_balance_dest
FROM fact"""


def overall_fraud_rate(tx: DataFrame) -> DataFrame:
    return fact_rows(tx).agg(
        (F.try_divide(F.count_if(F.col("is_fraud") == 1).cast("double"),
                      F.count("is_fraud")) * 100).alias("overall_fraud_rate"))


OVERALL_FRAUD_RATE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT 100.0 * count(CASE WHEN isFraud = 1 THEN 1 END) / nullif(count(isFraud), 0) AS overall_fraud_rate
FROM fact"""


def fraud_rate_given_type(tx: DataFrame) -> DataFrame:
    return (fact_rows(tx).groupBy(F.col("type").alias("transaction_type"))
            .agg((F.try_divide(F.count_if(F.col("is_fraud") == 1).cast("double"),
                               F.count("is_fraud")) * 100).alias("p_fraud_given_type")))


FRAUD_RATE_GIVEN_TYPE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT type AS transaction_type,
       100.0 * count(CASE WHEN isFraud = 1 THEN 1 END) / nullif(count(isFraud), 0) AS p_fraud_given_type
FROM fact GROUP BY type"""


def amount_stats_by_fraud(tx: DataFrame) -> DataFrame:
    """Mean, exact median and exact p95 of amount per class with rows."""
    rows = fact_rows(tx).withColumn("_class", fraud_class()).filter(F.col("_class").isNotNull())
    means = rows.groupBy("_class").agg(F.avg("amount").alias("mean_amount"))
    pct = exact_percentiles(rows, "amount", CLASS_PROBS, ["_class"])
    return means.join(pct, "_class", "left").select(
        F.col("_class").alias("is_fraud"), "mean_amount", "median_amount", "p95")


AMOUNT_STATS_BY_FRAUD_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CASE isFraud WHEN 1 THEN 'fraud' ELSE 'non_fraud' END AS is_fraud,
       avg(amount) AS mean_amount, quantile_cont(amount, 0.5) AS median_amount,
       quantile_cont(amount, 0.95) AS p95
FROM fact WHERE isFraud IN (0, 1) GROUP BY 1"""


def fraud_zero_balance(tx: DataFrame) -> DataFrame:
    fraud = F.col("is_fraud") == 1
    n = F.count_if(fraud)
    return fact_rows(tx).agg(
        (F.try_divide(F.count_if(fraud & (F.col("newbalance_orig") == 0)).cast("double"), n)
         * 100).alias("pct_orig_zero"),
        (F.try_divide(F.count_if(fraud & (F.col("newbalance_dest") == 0)).cast("double"), n)
         * 100).alias("pct_dest_zero"))


FRAUD_ZERO_BALANCE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT 100.0 * count(CASE WHEN isFraud = 1 AND newbalanceOrig = 0 THEN 1 END) / nullif(count(CASE WHEN isFraud = 1 THEN 1 END), 0)
           AS pct_orig_zero,
       100.0 * count(CASE WHEN isFraud = 1 AND newbalanceDest = 0 THEN 1 END) / nullif(count(CASE WHEN isFraud = 1 THEN 1 END), 0)
           AS pct_dest_zero
FROM fact"""


def abs_drains(tx: DataFrame, drain: str = "balance_change") -> DataFrame:
    return fact_rows(tx).select(F.abs(balance_drain(drain)).alias("abs_drain"), "is_fraud")


def drain_percentiles(tx: DataFrame, probs=TAIL_PROBS, drain: str = "balance_change") -> DataFrame:
    """Exact continuous percentiles of |drain| over all fact rows (one row)."""
    return exact_percentiles(abs_drains(tx, drain), "abs_drain", probs)


DRAIN_PERCENTILES_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.90) AS p90,
       quantile_cont(d, 0.95) AS p95, quantile_cont(d, 0.99) AS p99
FROM (SELECT abs(oldbalanceOrg - newbalanceOrig) AS d FROM fact) WHERE d IS NOT NULL"""


def approx_drain_percentiles(tx: DataFrame, probs=TAIL_PROBS, accuracy: int = 10_000):
    """Sketch percentiles of |drain|; rank error at most n/accuracy."""
    return approx_percentiles(abs_drains(tx), "abs_drain", probs, accuracy=accuracy)


def fraud_given_threshold(tx: DataFrame, probs=TAIL_PROBS, drain: str = "balance_change") -> DataFrame:
    """Fraud fraction among rows with |drain| strictly above each tail percentile.

    The four thresholds are one row of scalars, read once and used as literals
    in a single aggregation over the fact rows.
    """
    thresholds = drain_percentiles(tx, probs, drain).first()
    d = abs_drains(tx, drain).filter(F.col("abs_drain").isNotNull())
    aggs = []
    for label in probs:
        t = thresholds[label]
        above = (F.col("abs_drain") > F.lit(t)) if t is not None else F.lit(False)
        aggs += [F.count_if(above).alias(f"{label}_n"),
                 F.count_if(above & (F.col("is_fraud") == 1)).alias(f"{label}_f")]
    counts = d.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(label).alias("threshold_label"),
        F.lit(thresholds[label]).cast("double").alias("threshold_value"),
        F.try_divide(F.col(f"{label}_f").cast("double"), F.col(f"{label}_n"))
        .alias("p_fraud_given_threshold")) for label in probs])
    return counts.select(F.inline(rows))


FRAUD_GIVEN_THRESHOLD_SQL = f"""WITH {FACT_ROWS_SQL},
d AS (SELECT abs(oldbalanceOrg - newbalanceOrig) AS d, isFraud FROM fact
      WHERE oldbalanceOrg - newbalanceOrig IS NOT NULL),
p AS (SELECT quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.90) AS p90,
             quantile_cont(d, 0.95) AS p95, quantile_cont(d, 0.99) AS p99 FROM d),
t AS (SELECT 'p75' AS threshold_label, p75 AS threshold_value FROM p
      UNION ALL SELECT 'p90', p90 FROM p UNION ALL SELECT 'p95', p95 FROM p
      UNION ALL SELECT 'p99', p99 FROM p)
SELECT t.threshold_label, t.threshold_value,
       CAST(count(CASE WHEN d.d > t.threshold_value AND d.isFraud = 1 THEN 1 END) AS DOUBLE)
           / nullif(count(CASE WHEN d.d > t.threshold_value THEN 1 END), 0) AS p_fraud_given_threshold
FROM t, d GROUP BY t.threshold_label, t.threshold_value"""


def drain_inconsistency(tx: DataFrame, tol: float = 1.0, drain: str = "balance_change") -> DataFrame:
    """Percentage of fact rows whose |drain| exceeds ``tol``."""
    d = balance_drain(drain)
    return fact_rows(tx).agg(
        (F.try_divide(F.count_if(F.abs(d) > tol).cast("double"), F.count(d)) * 100)
        .alias("inconsistency_pct"))


DRAIN_INCONSISTENCY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT 100.0 * count(CASE WHEN abs(oldbalanceOrg - newbalanceOrig) > 1 THEN 1 END)
       / nullif(count(oldbalanceOrg - newbalanceOrig), 0) AS inconsistency_pct
FROM fact"""


def balance_drain_values(tx: DataFrame) -> DataFrame:
    d = balance_drain()
    return fact_rows(tx).select(d.alias("balance_drain")).filter(
        F.col("balance_drain").isNotNull() & ~F.isnan("balance_drain"))


BALANCE_DRAIN_VALUES_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT oldbalanceOrg - newbalanceOrig AS balance_drain FROM fact
WHERE oldbalanceOrg - newbalanceOrig IS NOT NULL AND NOT isnan(oldbalanceOrg - newbalanceOrig)"""


def fact_rows_with_ids(tx: DataFrame) -> DataFrame:
    """Fact rows carrying the ``transaction_id`` the warehouse fact gives them."""
    return dense_ids(fact_rows(tx), schemas.TRANSACTION_COLUMNS, "transaction_id",
                     tiebreak=True)


def balance_anomalies(tx: DataFrame, tol: float = 0.01, drain: str = "balance_change") -> DataFrame:
    """Non-fraud rows whose sender balance moved by more than ``tol``."""
    rows = fact_rows_with_ids(tx)
    d = balance_drain(drain)
    return (rows.filter((F.col("is_fraud") == 0) & (F.abs(d) > tol))
            .select("transaction_id", "amount", d.alias("balance_drain"),
                    F.col("is_fraud").cast("boolean").alias("is_fraud")))


FACT_IDS_SQL = f"""{FACT_ROWS_SQL},
fact_ids AS (
    SELECT row_number() OVER (ORDER BY step NULLS FIRST, type NULLS FIRST,
               amount NULLS FIRST, nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST,
               newbalanceOrig NULLS FIRST, nameDest NULLS FIRST, oldbalanceDest NULLS FIRST,
               newbalanceDest NULLS FIRST, isFraud NULLS FIRST, isFlaggedFraud NULLS FIRST)
               AS transaction_id, *
    FROM fact)"""

BALANCE_ANOMALIES_SQL = f"""WITH {FACT_IDS_SQL}
SELECT transaction_id, amount, oldbalanceOrg - newbalanceOrig AS balance_drain,
       CAST(isFraud AS BOOLEAN) AS is_fraud
FROM fact_ids WHERE isFraud = 0 AND abs(oldbalanceOrg - newbalanceOrig) > 0.01"""


def fraud_summary(tx: DataFrame) -> DataFrame:
    """Fraud metrics as (metric, value, group) rows.

    Rows: ``overall_fraud_rate`` (group ``overall``); ``mean_amount_<c>``,
    ``median_amount_<c>`` and ``p95_amount_<c>`` for c in ``fraud`` and
    ``non_fraud`` (group c); ``pct_fraud_new_balance_orig_zero`` and
    ``pct_fraud_new_balance_dest_zero`` (group ``fraud``); and one
    ``p_fraud_given_type`` per type (group = type text). Rates are percentages;
    an empty class gives NULL values; no fact rows gives no rows.
    """
    rows = fact_rows(tx)
    fraud = F.col("is_fraud") == 1
    n_fraud = F.count_if(fraud)

    def pct(num, den):
        return F.try_divide(num.cast("double"), den) * 100

    def metric(name, value, group):
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"),
                        group.alias("group"))

    scalars = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        pct(n_fraud, F.count("is_fraud")).alias("_overall"),
        pct(F.count_if(fraud & (F.col("newbalance_orig") == 0)), n_fraud).alias("_orig_zero"),
        pct(F.count_if(fraud & (F.col("newbalance_dest") == 0)), n_fraud).alias("_dest_zero"))
    head = scalars.filter(F.col("_rows") > 0).select(F.inline(F.array(
        metric("overall_fraud_rate", F.col("_overall"), F.lit("overall")),
        metric("pct_fraud_new_balance_orig_zero", F.col("_orig_zero"), F.lit("fraud")),
        metric("pct_fraud_new_balance_dest_zero", F.col("_dest_zero"), F.lit("fraud")))))

    classes = tx.sparkSession.createDataFrame([("fraud",), ("non_fraud",)], "_class string")
    stats = amount_stats_by_fraud(tx).withColumnRenamed("is_fraud", "_class")
    has_rows = rows.agg((F.count(F.lit(1)) > 0).alias("_any")).scalar()
    per_class = (F.broadcast(classes).join(stats, "_class", "left").filter(has_rows)
                 .select(F.inline(F.array(
                     metric("mean_amount", F.col("mean_amount"), F.col("_class")),
                     metric("median_amount", F.col("median_amount"), F.col("_class")),
                     metric("p95_amount", F.col("p95"), F.col("_class")))))
                 .select(F.concat_ws("_", "metric", "group").alias("metric"), "value", "group"))
    by_type = fraud_rate_given_type(tx).select(
        F.lit("p_fraud_given_type").alias("metric"), F.col("p_fraud_given_type").alias("value"),
        F.col("transaction_type").alias("group"))
    return head.unionByName(per_class).unionByName(by_type)


FRAUD_SUMMARY_SQL = f"""WITH {FACT_ROWS_SQL},
o AS (SELECT 100.0 * count(CASE WHEN isFraud = 1 THEN 1 END) / nullif(count(isFraud), 0) AS rate,
             100.0 * count(CASE WHEN isFraud = 1 AND newbalanceOrig = 0 THEN 1 END) / nullif(count(CASE WHEN isFraud = 1 THEN 1 END), 0) AS oz,
             100.0 * count(CASE WHEN isFraud = 1 AND newbalanceDest = 0 THEN 1 END) / nullif(count(CASE WHEN isFraud = 1 THEN 1 END), 0) AS dz,
             count(*) AS n FROM fact),
c AS (SELECT * FROM (VALUES ('fraud', 1), ('non_fraud', 0)) v(cls, lbl)),
s AS (SELECT c.cls, avg(f.amount) AS mean_amount, quantile_cont(f.amount, 0.5) AS median_amount,
             quantile_cont(f.amount, 0.95) AS p95
      FROM c LEFT JOIN fact f ON f.isFraud = c.lbl GROUP BY c.cls)
SELECT 'overall_fraud_rate' AS metric, rate AS value, 'overall' AS "group" FROM o WHERE n > 0
UNION ALL SELECT 'pct_fraud_new_balance_orig_zero', oz, 'fraud' FROM o WHERE n > 0
UNION ALL SELECT 'pct_fraud_new_balance_dest_zero', dz, 'fraud' FROM o WHERE n > 0
UNION ALL SELECT 'mean_amount_' || cls, mean_amount, cls FROM s WHERE (SELECT n FROM o) > 0
UNION ALL SELECT 'median_amount_' || cls, median_amount, cls FROM s WHERE (SELECT n FROM o) > 0
UNION ALL SELECT 'p95_amount_' || cls, p95, cls FROM s WHERE (SELECT n FROM o) > 0
UNION ALL SELECT 'p_fraud_given_type', 100.0 * count(CASE WHEN isFraud = 1 THEN 1 END) / nullif(count(isFraud), 0), type
          FROM fact GROUP BY type"""


def _labelled(rows: DataFrame, *keys) -> DataFrame:
    is_fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_count"), F.sum("amount").alias("total_amount"),
        F.count_if(is_fraud).alias("fraud_count"),
        F.sum(F.when(is_fraud, F.col("amount")).otherwise(0.0)).alias("fraud_amount")
    ).withColumn("fraud_rate", F.col("fraud_count") / F.col("total_count"))


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Share of fraud among all rows of an hour of day and type, over all days."""
    return _labelled(fact_rows(tx), hour_of_day().alias("hour_of_day"),
                     F.col("type").alias("transaction_type_name")).drop("total_amount", "fraud_amount")


FRAUD_RATE_BY_HOUR_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST((step - 1) % 24 AS INTEGER) AS hour_of_day, type AS transaction_type_name,
       count(*) AS total_count, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM fact GROUP BY 1, 2"""


def fraud_by_account_types(tx: DataFrame) -> DataFrame:
    """Volume and fraud by the account types of sender and receiver."""
    def kind(name: str):
        return F.when(F.col(name).startswith("M"), "Merchant").otherwise("Customer")
    return _labelled(fact_rows(tx), kind("name_orig").alias("sender_type"),
                     kind("name_dest").alias("receiver_type"))


FRAUD_BY_ACCOUNT_TYPES_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CASE WHEN starts_with(nameOrig, 'M') THEN 'Merchant' ELSE 'Customer' END AS sender_type,
       CASE WHEN starts_with(nameDest, 'M') THEN 'Merchant' ELSE 'Customer' END AS receiver_type,
       count(*) AS total_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM fact GROUP BY 1, 2"""


def drain_measures_by_type(tx: DataFrame) -> DataFrame:
    """Both readings of the balance drain side by side, per type.

    Counts rows off by more than 1, and ordinary rows off by more than 0.01.
    """
    kinds = ("balance_change", "residual")
    off = {k: F.abs(balance_drain(k)) for k in kinds}
    counts = fact_rows(tx).groupBy(F.col("type").alias("transaction_type_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(off[k] > 1).alias(f"{k}_1") for k in kinds],
        *[F.count_if((off[k] > 0.01) & (F.col("is_fraud") == 0)).alias(f"{k}_2") for k in kinds])
    return counts.select("transaction_type_name", "n_rows", F.inline(F.array(*[F.struct(
        F.lit(k).alias("measure"), F.col(f"{k}_1").alias("n_inconsistent"),
        F.col(f"{k}_2").alias("n_anomalies")) for k in kinds]))).select(
        "transaction_type_name", "measure", "n_rows", "n_inconsistent",
        (100 * F.col("n_inconsistent") / F.col("n_rows")).alias("inconsistency_pct"), "n_anomalies")


DRAIN_MEASURES_BY_TYPE_SQL = f"""WITH {FACT_ROWS_SQL},
m AS (SELECT type, isFraud, 'balance_change' AS measure, oldbalanceOrg - newbalanceOrig AS v FROM fact
      UNION ALL SELECT type, isFraud, 'residual', oldbalanceOrg - newbalanceOrig - amount FROM fact)
SELECT type AS transaction_type_name, measure, count(*) AS n_rows,
       count(*) FILTER (WHERE abs(v) > 1) AS n_inconsistent,
       100.0 * count(*) FILTER (WHERE abs(v) > 1) / count(*) AS inconsistency_pct,
       count(*) FILTER (WHERE isFraud = 0 AND abs(v) > 0.01) AS n_anomalies
FROM m GROUP BY type, measure"""


def fraud_rules(thresholds: dict[str, float | None]) -> dict[str, F.Column]:
    """The rules by name, over ``amount``, ``drain`` and the log's own columns."""
    above = {c: F.col(c) > F.lit(t).cast("double") for c, t in thresholds.items()}
    emptied = (F.col("oldbalance_org") > 0) & (F.col("newbalance_orig") == 0)
    return {
        "flagged": F.col("is_flagged_fraud") == 1,
        "large_amount": above["amount"],
        "large_drain": above["drain"],
        "emptied": emptied,
        "combined": above["amount"] & above["drain"] & emptied,
    }


def fraud_rule_backtest(tx: DataFrame, tail: float = 0.95) -> DataFrame:
    """What each rule selects among labelled fact rows, and how much fraud it catches.

    "Large" means above the ``tail`` percentile of the same rows. Both percentiles come
    from one selection over (measure, value) rows, and all rules from one aggregation.
    """
    rows = fact_rows(tx).filter(F.col("is_fraud").isNotNull()).withColumn("drain", F.abs(balance_drain()))
    measures = ("amount", "drain")
    values = rows.select(F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])))
    limits = {r["measure"]: r["limit"] for r in
              exact_percentiles(values, "value", {"limit": tail}, ["measure"]).collect()}
    rules = fraud_rules({m: limits.get(m) for m in measures})
    fraud = F.col("is_fraud") == 1
    counts = rows.agg(F.count_if(fraud).alias("_fraud"),
                      *[F.count_if(rule).alias(f"{name}_n") for name, rule in rules.items()],
                      *[F.count_if(rule & fraud).alias(f"{name}_f") for name, rule in rules.items()])
    ratio = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("rule"), F.col(f"{name}_n").alias("n_selected"), F.col(f"{name}_f").alias("n_fraud"),
        ratio(f"{name}_f", f"{name}_n").alias("precision"), ratio(f"{name}_f", "_fraud").alias("recall"))
        for name in rules])))


FRAUD_RULE_BACKTEST_SQL = f"""WITH {FACT_ROWS_SQL},
r AS (SELECT *, abs(oldbalanceOrg - newbalanceOrig) AS drain FROM fact WHERE isFraud IS NOT NULL),
p AS (SELECT quantile_cont(amount, 0.95) AS a, quantile_cont(drain, 0.95) AS d FROM r),
f AS (SELECT isFraud, isFlaggedFraud = 1 AS flagged, amount > a AS large_amount, drain > d AS large_drain,
             oldbalanceOrg > 0 AND newbalanceOrig = 0 AS emptied FROM r, p),
s AS (SELECT isFraud, unnest(['flagged', 'large_amount', 'large_drain', 'emptied', 'combined']) AS rule,
             unnest([flagged, large_amount, large_drain, emptied, large_amount AND large_drain AND emptied]) AS hit
      FROM f),
names AS (SELECT unnest(['flagged', 'large_amount', 'large_drain', 'emptied', 'combined']) AS rule)
SELECT rule, count(*) FILTER (WHERE hit) AS n_selected, count(*) FILTER (WHERE hit AND isFraud = 1) AS n_fraud,
       count(*) FILTER (WHERE hit AND isFraud = 1) / nullif(count(*) FILTER (WHERE hit), 0) AS precision,
       count(*) FILTER (WHERE hit AND isFraud = 1) / nullif(count(*) FILTER (WHERE isFraud = 1), 0) AS recall
FROM names LEFT JOIN s USING (rule) GROUP BY rule"""


def measure_values() -> dict[str, F.Column]:
    """The single numbers of a transaction that a fraud rule can look at."""
    return {"amount": F.col("amount"), "oldbalanceOrg": F.col("oldbalance_org"),
            "newbalanceOrig": F.col("newbalance_orig"), "oldbalanceDest": F.col("oldbalance_dest"),
            "newbalanceDest": F.col("newbalance_dest"), "balance_change": balance_drain(),
            "residual": balance_drain("residual"),
            "hour_of_day": hour_of_day(F.col("step"))}


def fraud_measure_separation(tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """How well each measure alone tells fraud from ordinary rows, per transaction type.

    ``auc`` is the share of (fraud, ordinary) pairs of a type in which the fraud row has
    the larger value, equal values counting half: 0.5 is no separation, 0 and 1 are
    complete ones. Rows are counted per value first, so a balance of 0 that half of all
    rows share is one row afterwards, and no pair is ever formed: a value's ordinary rows
    below it come from running counts in value order. A NULL value forms no pairs.
    Types that lack either class have no rows.
    """
    keys = ["transaction_type_name", "measure"]
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                       for name, value in measure_values().items()])
    labelled = fact_rows(tx).filter(F.col("is_fraud").isin(0, 1))
    per_value = (labelled.select(F.col("type").alias("transaction_type_name"), "is_fraud", F.inline(values))
                 .groupBy(*keys, "value").agg(F.count_if(F.col("is_fraud") == 1).alias("fraud"),
                                              F.count_if(F.col("is_fraud") == 0).alias("ordinary")))
    known = F.col("value").isNotNull()
    ranked = with_earlier(per_value.withColumn("compared", F.when(known, F.col("ordinary")).otherwise(0)),
                          keys, "value", {"below": ("sum", "compared")}, partitions)
    won = F.col("fraud").cast("double") * (F.col("below") + F.col("compared") / 2)
    pairs = F.sum(F.when(known, F.col("fraud"))).cast("double") * F.sum("compared")
    return (ranked.groupBy(*keys)
            .agg(F.sum("fraud").alias("n_fraud"), F.sum("ordinary").alias("n_ordinary"),
                 F.try_divide(F.sum(F.when(known, won)), pairs).alias("auc"))
            .filter((F.col("n_fraud") > 0) & (F.col("n_ordinary") > 0)))


FRAUD_MEASURE_SEPARATION_SQL = f"""WITH {FACT_ROWS_SQL},
w AS (SELECT type, isFraud, CAST(amount AS DOUBLE) AS amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest,
             newbalanceDest, oldbalanceOrg - newbalanceOrig AS balance_change,
             oldbalanceOrg - newbalanceOrig - amount AS residual,
             CAST((step - 1) % 24 AS DOUBLE) AS hour_of_day
      FROM fact WHERE isFraud IN (0, 1)),
m AS (UNPIVOT w ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, balance_change,
                   residual, hour_of_day INTO NAME measure VALUE v),
g AS (SELECT type, measure, v, count(*) FILTER (WHERE isFraud = 1) AS f,
             count(*) FILTER (WHERE isFraud = 0) AS o FROM m GROUP BY ALL),
b AS (SELECT *, coalesce(sum(o) OVER (PARTITION BY type, measure ORDER BY v
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT type AS transaction_type_name, measure, CAST(sum(f) AS BIGINT) AS n_fraud,
       CAST(sum(o) AS BIGINT) AS n_ordinary,
       CAST(sum(f * (below + o / 2)) AS DOUBLE) / (sum(f) * sum(o)) AS auc
FROM b GROUP BY type, measure HAVING sum(f) > 0 AND sum(o) > 0"""
