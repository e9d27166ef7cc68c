"""Macro enrichment: typed macro series, monthly transaction totals and the
relationships between them.

A transaction step is read as one calendar month from an anchor date (step 1
is the anchor month), which lets hourly simulated activity be compared with
monthly macro series. ``step_unit="hour"`` offers the literal reading instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import MissingColumnsError, quoted
from ledgerlens.functions.parsing import iso_date, number
from ledgerlens.functions.simtime import step_month
from ledgerlens.operators.correlation import multiple_regression, pearson, relationship_summary
from ledgerlens.plans.activity import FACT_ROWS_SQL
from ledgerlens.plans.warehouse import fact_rows

DEFAULT_ANCHOR = "2019-01-01"
CASE_UNEMPLOYMENT = "Case 1: unemployment vs cash-out volume"
CASE_FX = "Case 2: usd/eur vs transfer amount"


def series_columns(columns: list[str], target: str, aliases=None) -> tuple[str, str]:
    """(date column, value column) of one landed series, matched case-sensitively.

    Date: the first of ``DATE``, ``date``, ``observation_date`` present, else the
    first column when there are at least two. Value: the target name, else the
    first alias present, else the target in upper, lower or capitalised form.
    """
    date_col = next((c for c in schemas.SERIES_DATE_COLUMNS if c in columns), None)
    if date_col is None and len(columns) >= 2:
        date_col = columns[0]
    aliases = schemas.SERIES_VALUE_ALIASES.get(target, []) if aliases is None else aliases
    candidates = [target, *aliases, target.upper(), target.lower(), target.capitalize()]
    value_col = next((c for c in candidates if c in columns), None)
    missing = [what for what, c in (("date", date_col), (target, value_col)) if c is None]
    if missing:
        raise MissingColumnsError(f"series {target}: missing column(s) {', '.join(missing)}"
                                  f" among {columns}")
    return date_col, value_col


def normalize_series(df: DataFrame, target: str, aliases=None) -> DataFrame:
    """(series, date, value) rows whose date and value both parse."""
    date_col, value_col = series_columns(df.columns, target, aliases)
    return (df.select(F.lit(target).alias("series"),
                      iso_date(F.col(quoted(date_col)).cast("string")).alias("date"),
                      number(F.col(quoted(value_col)).cast("string")).alias("value"))
            .filter(F.col("date").isNotNull() & F.col("value").isNotNull()))


def normalized_series(landed: dict[str, DataFrame]) -> DataFrame:
    """The landed series (keyed UNRATE, CPIAUCSL, DEXUSEU) as one long table."""
    parts = [normalize_series(df, schemas.SERIES_TARGETS[name]) for name, df in landed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _num_sql(col):
    return f"CASE WHEN isfinite(try_cast({col} AS DOUBLE)) THEN try_cast({col} AS DOUBLE) END"


def _date_sql(col):
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


NORMALIZED_SERIES_SQL = f"""
SELECT 'unemployment_rate' AS series, {_date_sql('observation_date')} AS date,
       {_num_sql('UNRATE')} AS value FROM unrate_obs
UNION ALL SELECT 'cpi', {_date_sql('DATE')}, {_num_sql('CPIAUCSL')} FROM cpi_obs
UNION ALL SELECT 'usd_eur', {_date_sql('observation_date')}, {_num_sql('DEXUSEU')} FROM fx_obs"""

NORMALIZE_SERIES_SQL = f"SELECT * FROM ({NORMALIZED_SERIES_SQL}) " \
                       "WHERE date IS NOT NULL AND value IS NOT NULL"


def monthly_series_mean(series: DataFrame) -> DataFrame:
    return (series.groupBy("series", F.trunc("date", "month").alias("month"))
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_obs")))


MONTHLY_SERIES_MEAN_SQL = f"""
SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS value,
       count(*) AS n_obs
FROM ({NORMALIZE_SERIES_SQL}) GROUP BY ALL"""


def monthly_type_totals(tx: DataFrame, anchor: str = DEFAULT_ANCHOR,
                        step_unit: str = "month") -> DataFrame:
    """Per step and type: count and amount, with the step's calendar month.

    The aggregation runs before the month mapping, so the only shuffle carries
    one row per step and type.
    """
    per_step = (fact_rows(tx).groupBy("step", F.col("type").alias("transaction_type_name"))
                .agg(F.count(F.lit(1)).alias("transaction_count"),
                     F.sum("amount").alias("total_amount")))
    return (per_step.select(step_month("step", anchor, step_unit).alias("month"),
                            "transaction_type_name", "transaction_count", "total_amount")
            .orderBy("month", "transaction_type_name"))


def _monthly_sql(anchor: str) -> str:
    return f"""{FACT_ROWS_SQL},
per AS (SELECT step, type, count(*) AS n, sum(amount) AS s FROM fact GROUP BY step, type),
mt AS (SELECT CAST(DATE '{anchor}' + to_months(CAST(step - 1 AS INTEGER)) AS DATE) AS month,
              type AS transaction_type_name, n AS transaction_count, s AS total_amount
       FROM per)"""


MONTHLY_TYPE_TOTALS_SQL = f"WITH {_monthly_sql(DEFAULT_ANCHOR)} SELECT * FROM mt"


def monthly_cash_out_volume(tx: DataFrame, anchor: str = DEFAULT_ANCHOR,
                            step_unit: str = "month") -> DataFrame:
    """Number of exact ``CASH_OUT`` fact rows per month."""
    mt = monthly_type_totals(tx, anchor, step_unit)
    return (mt.filter(F.col("transaction_type_name") == "CASH_OUT").groupBy("month")
            .agg(F.sum("transaction_count").cast("long").alias("cash_out_volume"))
            .orderBy("month"))


MONTHLY_CASH_OUT_VOLUME_SQL = f"""WITH {_monthly_sql(DEFAULT_ANCHOR)}
SELECT month, CAST(sum(transaction_count) AS BIGINT) AS cash_out_volume FROM mt
WHERE transaction_type_name = 'CASH_OUT' GROUP BY month ORDER BY month"""


def monthly_transfer_amount(tx: DataFrame, anchor: str = DEFAULT_ANCHOR,
                            step_unit: str = "month") -> DataFrame:
    """Total amount of exact ``TRANSFER`` fact rows per month."""
    mt = monthly_type_totals(tx, anchor, step_unit)
    return (mt.filter(F.col("transaction_type_name") == "TRANSFER").groupBy("month")
            .agg(F.sum("total_amount").alias("transfer_amount")).orderBy("month"))


MONTHLY_TRANSFER_AMOUNT_SQL = f"""WITH {_monthly_sql(DEFAULT_ANCHOR)}
SELECT month, sum(total_amount) AS transfer_amount FROM mt
WHERE transaction_type_name = 'TRANSFER' GROUP BY month ORDER BY month"""


def join_by_month(monthly: DataFrame, series: DataFrame, value_name: str,
                  resample: str | None = None) -> DataFrame:
    """Inner join on month of a monthly table and one typed series.

    Series dates are truncated to the month. By default every observation of
    the month makes its own row (a daily series repeats the monthly value once
    per quote); ``resample="mean"`` averages the month's observations first.
    """
    s = series.select(F.trunc("date", "month").alias("month"), F.col("value").alias(value_name))
    if resample == "mean":
        s = s.groupBy("month").agg(F.avg(value_name).alias(value_name))
    elif resample is not None:
        raise ValueError(f"unknown resample {resample!r}")
    return monthly.join(s, "month").dropna()


def unemployment_vs_cash_out(tx: DataFrame, unrate: DataFrame,
                             anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    series = normalize_series(unrate, "unemployment_rate")
    return join_by_month(monthly_cash_out_volume(tx, anchor), series, "unemployment_rate") \
        .select("month", "cash_out_volume", "unemployment_rate")


UNEMPLOYMENT_VS_CASH_OUT_SQL = f"""WITH {_monthly_sql(DEFAULT_ANCHOR)},
c AS (SELECT month, CAST(sum(transaction_count) AS BIGINT) AS cash_out_volume FROM mt
      WHERE transaction_type_name = 'CASH_OUT' GROUP BY month),
u AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, value AS unemployment_rate
      FROM ({NORMALIZE_SERIES_SQL}) WHERE series = 'unemployment_rate')
SELECT c.month, c.cash_out_volume, u.unemployment_rate FROM c JOIN u USING (month)"""


def fx_vs_transfer(tx: DataFrame, fx: DataFrame, anchor: str = DEFAULT_ANCHOR,
                   resample: str | None = None) -> DataFrame:
    series = normalize_series(fx, "usd_eur")
    return join_by_month(monthly_transfer_amount(tx, anchor), series, "usd_eur",
                         resample).select("month", "transfer_amount", "usd_eur")


FX_VS_TRANSFER_SQL = f"""WITH {_monthly_sql(DEFAULT_ANCHOR)},
t AS (SELECT month, sum(total_amount) AS transfer_amount FROM mt
      WHERE transaction_type_name = 'TRANSFER' GROUP BY month),
x AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, value AS usd_eur
      FROM ({NORMALIZE_SERIES_SQL}) WHERE series = 'usd_eur')
SELECT t.month, t.transfer_amount, x.usd_eur FROM t JOIN x USING (month)"""


def macro_relationship_summary(tx: DataFrame, unrate: DataFrame, fx: DataFrame,
                               anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Correlation and regression for both cases, one row per case."""
    case1 = relationship_summary(unemployment_vs_cash_out(tx, unrate, anchor),
                                 "unemployment_rate", "cash_out_volume", CASE_UNEMPLOYMENT)
    case2 = relationship_summary(fx_vs_transfer(tx, fx, anchor), "usd_eur",
                                 "transfer_amount", CASE_FX)
    return case1.unionByName(case2)


def macro_lag_correlations(tx: DataFrame, unrate: DataFrame, fx: DataFrame, anchor: str = DEFAULT_ANCHOR,
                           max_lag: int = 12) -> DataFrame:
    """(label, lag, n_months, pearson): do monthly totals follow a series with a delay?

    At lag k the total of a month is paired with the mean of the series k months
    earlier. Each month of a series is spread over all lags before one join on month, and
    one aggregation gives all correlations; a lag without pairs still has its row.
    """
    totals = {"unemployment": monthly_cash_out_volume(tx, anchor).toDF("month", "total"),
              "usd_eur": monthly_transfer_amount(tx, anchor).toDF("month", "total")}
    series = {"unemployment": normalize_series(unrate, "unemployment_rate"), "usd_eur": normalize_series(fx, "usd_eur")}
    label = lambda rows, name: rows.select(F.lit(name).alias("label"), "month", F.col(rows.columns[-1]).cast("double"))
    means = [label(s.groupBy(F.trunc("date", "month").alias("month")).agg(F.avg("value").alias("value")), name)
             for name, s in series.items()]
    wanted = [label(t, name) for name, t in totals.items()]
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    led = (means[0].unionByName(means[1]).select("*", lags)
           .withColumn("month", F.add_months("month", F.col("lag"))))
    pairs = led.join(wanted[0].unionByName(wanted[1]), ["label", "month"]).dropna()
    every = tx.sparkSession.createDataFrame([(name,) for name in series], "label string").select("label", lags)
    found = pairs.groupBy("label", "lag").agg(F.count(F.lit(1)).alias("n_months"), pearson("value", "total").alias("pearson"))
    return every.join(found, ["label", "lag"], "left").select(
        "label", "lag", F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"), "pearson")


MACRO_LAG_CORRELATIONS_SQL = f"""WITH {_monthly_sql(DEFAULT_ANCHOR)},
t AS (SELECT 'unemployment' AS label, month, CAST(sum(transaction_count) AS DOUBLE) AS total FROM mt
      WHERE transaction_type_name = 'CASH_OUT' GROUP BY month
      UNION ALL SELECT 'usd_eur', month, sum(total_amount) FROM mt
      WHERE transaction_type_name = 'TRANSFER' GROUP BY month),
s AS (SELECT CASE series WHEN 'usd_eur' THEN series ELSE 'unemployment' END AS label,
             CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS value
      FROM ({NORMALIZE_SERIES_SQL}) WHERE series <> 'cpi' GROUP BY ALL),
k AS (SELECT label, CAST(lag AS INTEGER) AS lag FROM (VALUES ('unemployment'), ('usd_eur')) v(label), range(13) r(lag)),
p AS (SELECT k.label, k.lag, t.total, s.value FROM k JOIN t ON t.label = k.label
      JOIN s ON s.label = k.label AND s.month = CAST(t.month - to_months(k.lag) AS DATE))
SELECT k.label, k.lag, count(p.total) AS n_months,
       CASE WHEN count(p.total) > 1 AND stddev_pop(p.total) > 0 AND stddev_pop(p.value) > 0
            THEN corr(p.value, p.total) END AS pearson
FROM k LEFT JOIN p ON p.label = k.label AND p.lag = k.lag GROUP BY k.label, k.lag"""


def macro_controlled_regression(tx: DataFrame, series: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Do cash-outs still follow unemployment, and transfers the exchange rate, once prices
    and the other series are held constant?

    ``series`` is the typed long table of all three series. Observations are the months
    that have the outcome and a mean of every series; each outcome gives one row per term.
    """
    terms = ["unemployment_rate", "usd_eur", "cpi"]
    monthly = monthly_series_mean(series).groupBy("month").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in terms])
    outcomes = [monthly_cash_out_volume(tx, anchor), monthly_transfer_amount(tx, anchor)]
    fits = [multiple_regression(o.join(monthly, "month"), o.columns[-1], terms).select(
        F.lit(o.columns[-1]).alias("outcome"), "term", F.col("n").alias("n_months"), "coefficient",
        "std_error", "p_value") for o in outcomes]
    return fits[0].unionByName(fits[1])
