"""All checks and analyses from one stored warehouse.

The six tables are stored once; every report is computed from them and the landed
macro series, stored as a table of its own, and summed up by a control total that
shows at a glance whether two runs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans import activity, complaints, distributions, fraud, macro, quality
from ledgerlens.plans.warehouse import Warehouse, stored_transactions
from ledgerlens.sources.files import write_parquet

# Column whose sum is the control total of each report.
CONTROL_COLUMNS = {
    "warehouse_quality_report": "violations",
    "daily_volume": "volume",
    "daily_fraud": "fraud_count",
    "daily_mean_amount": "mean_amount",
    "fit_log_normal": "mu",
    "drain_inconsistency": "inconsistency_pct",
    "fraud_summary": "value",
    "fraud_given_threshold": "threshold_value",
    "complaint_trend": "complaint_count",
    "top_issues": "issue_count",
    "macro_relationship_summary": "ols_slope",
}


def write_reports(wh: Warehouse, stored_complaints: DataFrame, unrate: DataFrame, fx: DataFrame,
                  folder: str) -> DataFrame:
    """Write every report below ``folder``; return (report, n_rows, control_total).

    Violations found by the quality report are reported like any other result.
    """
    spark = stored_complaints.sparkSession
    tx = stored_transactions(wh)
    cases = stored_complaints.withColumn("date_received", F.col("date_received").cast("string"))
    reports = {
        "warehouse_quality_report": quality.quality_report(wh),
        "daily_volume": activity.daily_volume(tx),
        "daily_fraud": activity.daily_fraud(tx),
        "daily_mean_amount": activity.daily_mean_amount(tx),
        "fit_log_normal": distributions.fit_log_normal(tx),
        "drain_inconsistency": fraud.drain_inconsistency(tx),
        "fraud_summary": fraud.fraud_summary(tx),
        "fraud_given_threshold": fraud.fraud_given_threshold(tx),
        "complaint_trend": complaints.complaint_trend(cases),
        "top_issues": complaints.top_issues(cases),
        "macro_relationship_summary": macro.macro_relationship_summary(tx, unrate, fx),
    }
    summary = []
    for name, report in reports.items():
        write_parquet(report, f"{folder}/{name}")
        total = F.sum(F.col(CONTROL_COLUMNS[name]).cast("double"))
        summary.append((name, *spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)), total).first()))
    return spark.createDataFrame(summary, "report string, n_rows long, control_total double")
