"""Row-level derived columns used across the analyses, as two reusable projections.

``complaint_flags`` derives, per complaint export row, the parsed id and date,
the month keys and the product predicates. ``transaction_measures`` derives,
per fact row, simulated time, log amount, drain measures, merchant flags and a
guarded balance ratio. Both are single scans with no shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import lenient_date, whole_number
from ledgerlens.functions.simtime import hour_of_day, sim_day, sim_week, step_month
from ledgerlens.plans.activity import FACT_ROWS_SQL
from ledgerlens.plans.complaints import (PRODUCT_TERMS, TREND_PRODUCTS, lenient_date_sql,
                                         whole_number_sql)
from ledgerlens.plans.warehouse import fact_rows, log_amount


def complaint_flags(raw: DataFrame) -> DataFrame:
    received = lenient_date("date_received")
    product = F.lower(F.col("product"))
    return raw.select(
        whole_number("complaint_id").alias("complaint_id"),
        F.coalesce("product", F.lit("")).alias("product"),
        received.alias("date_received"),
        F.date_format(received, "yyyy-MM").alias("year_month"),
        F.trunc(received, "month").alias("month"),
        F.coalesce(product.contains(PRODUCT_TERMS[0]), F.lit(False)).alias("mentions_credit_card"),
        F.coalesce(product.contains(PRODUCT_TERMS[1]), F.lit(False))
        .alias("mentions_checking_or_savings"),
        F.coalesce(F.col("product").isin(*TREND_PRODUCTS), F.lit(False)).alias("is_trend_product"),
        F.coalesce(F.col("company_response_to_consumer"), F.lit("")).alias("resolution"))


COMPLAINT_FLAGS_SQL = f"""SELECT {whole_number_sql('complaint_id')} AS complaint_id,
       coalesce(product, '') AS product, {lenient_date_sql('date_received')} AS date_received,
       strftime({lenient_date_sql('date_received')}, '%Y-%m') AS year_month,
       CAST(date_trunc('month', {lenient_date_sql('date_received')}) AS DATE) AS month,
       coalesce(contains(lower(product), 'credit card'), false) AS mentions_credit_card,
       coalesce(contains(lower(product), 'checking or savings'), false)
           AS mentions_checking_or_savings,
       coalesce(product IN ('Credit card', 'Checking or savings account'), false)
           AS is_trend_product,
       coalesce(company_response_to_consumer, '') AS resolution
FROM complaint_rows"""


def transaction_measures(tx: DataFrame, anchor: str = "2019-01-01") -> DataFrame:
    rows = fact_rows(tx)
    y = log_amount("amount")
    drain = F.col("oldbalance_org") - F.col("newbalance_orig")
    return rows.select(
        "step", "type", "amount", sim_day().alias("sim_day"), sim_week().alias("sim_week"),
        hour_of_day().alias("hour_of_day"), step_month("step", anchor).alias("step_month"),
        y.alias("log_amount"), drain.alias("balance_drain"), F.abs(drain).alias("abs_drain"),
        (drain - F.col("amount")).alias("residual_drain"),
        F.col("name_dest").startswith("M").alias("receiver_is_merchant"),
        F.when(F.col("type").isin("TRANSFER", "CASH_OUT"), "money_out")
        .when(F.col("type") == "CASH_IN", "money_in").otherwise("other").alias("flow"),
        F.try_divide(F.col("amount"), F.col("oldbalance_org")).alias("share_of_balance"))


TRANSACTION_MEASURES_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT step, type, amount, sim_day, CAST(floor((step - 1) / 168) + 1 AS INTEGER) AS sim_week,
       CAST((step - 1) % 24 AS INTEGER) AS hour_of_day,
       CAST(DATE '2019-01-01' + to_months(CAST(step - 1 AS INTEGER)) AS DATE) AS step_month,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       oldbalanceOrg - newbalanceOrig AS balance_drain,
       abs(oldbalanceOrg - newbalanceOrig) AS abs_drain,
       oldbalanceOrg - newbalanceOrig - amount AS residual_drain,
       starts_with(nameDest, 'M') AS receiver_is_merchant,
       CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 'money_out'
            WHEN type = 'CASH_IN' THEN 'money_in' ELSE 'other' END AS flow,
       CASE WHEN oldbalanceOrg <> 0 THEN amount / oldbalanceOrg END AS share_of_balance
FROM fact"""
