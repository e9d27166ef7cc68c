"""Ready-to-run jobs: each takes a Spark session and the folder holding the
landed tables (``<folder>/<table>.parquet``) and returns the result DataFrame.

Jobs that write datasets (ingestion, warehouse builds, streams, models) put
them in a fresh folder below the shared ``spark.checkpoint.dir`` and return what
they wrote; the underlying functions in :mod:`ledgerlens.sources`,
:mod:`ledgerlens.plans` and :mod:`ledgerlens.streaming` take explicit paths for
production use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas, tables
from ledgerlens.plans import (accounts, activity, build, cases, complaints, derived, distributions,
                              fraud, macro, model, profiles, quality, reports, views, warehouse)
from ledgerlens.session import checkpoint_root, materialize, work_path
from ledgerlens.sources import complaints as complaint_sources
from ledgerlens.sources import manifest, series, transactions
from ledgerlens.sources.files import current_version, table_folders, write_parquet
from ledgerlens.streaming import transactions as streams


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.processed_transactions(tables.raw_transactions(spark, data_dir))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and return what was written."""
    path = work_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- warehouse
def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id per distinct type text (NULL included), numbered in name order."""
    return _written(warehouse.dim_transaction_type(_tx(spark, data_dir)), "dim-transaction-type")


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sender or receiver name with its id and customer/merchant type."""
    return _written(warehouse.dim_account(_tx(spark, data_dir)), "dim-account")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulated day, week and hour of every step that occurs."""
    return _written(warehouse.dim_time(_tx(spark, data_dir)), "dim-time")


def account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account names over senders and receivers together."""
    return warehouse.account_names(_tx(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact of a build: surrogate keys, measures, dense ids."""
    return build.write_tables(_tx(spark, data_dir), work_path(spark, "fact")).fact_transactions


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that cash out what they just received, with the number of times."""
    return accounts.mule_accounts(_tx(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per hour of day and transaction type."""
    return fraud.fraud_rate_by_hour(_tx(spark, data_dir))


def fraud_by_account_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud between customers and merchants."""
    return fraud.fraud_by_account_types(_tx(spark, data_dir))


# ---------------------------------------------------------------- activity
def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per simulated day and transaction type."""
    return activity.daily_volume(_tx(spark, data_dir))


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per simulated day; days without fraud are absent."""
    return activity.daily_fraud(_tx(spark, data_dir))


def daily_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per simulated day and transaction type."""
    return activity.daily_mean_amount(_tx(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and count per type and sim_day / 30 bucket."""
    return activity.monthly_volume(_tx(spark, data_dir))


def step_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount per step and transaction type."""
    return activity.step_type_totals(_tx(spark, data_dir))


def amounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level TRANSFER and CASH_OUT amounts for distribution plots."""
    return activity.amounts_by_type(_tx(spark, data_dir))


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-paid receiving accounts, ties at the cut kept."""
    return activity.top_receivers(_tx(spark, data_dir))


def account_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and day: rows, amount, distinct receivers, frauds."""
    return activity.account_daily_activity(_tx(spark, data_dir))


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per type over the trailing 24 steps at each step."""
    return activity.rolling_fraud_rate(_tx(spark, data_dir))


def approx_distinct_senders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per simulated day."""
    return activity.approx_distinct_senders_by_day(_tx(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and p99 of amount per type."""
    return activity.approx_amount_quantiles_by_type(_tx(spark, data_dir))


# ---------------------------------------------------------------- fraud
def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, fraud count and fraud fraction per transaction type."""
    return fraud.fraud_by_type(_tx(spark, data_dir))


def fraud_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level label, type, amount and new balances."""
    return fraud.fraud_detail(_tx(spark, data_dir))


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of labelled fact rows that are fraud."""
    return fraud.overall_fraud_rate(_tx(spark, data_dir))


def fraud_rate_given_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud percentage within each transaction type."""
    return fraud.fraud_rate_given_type(_tx(spark, data_dir))


def amount_stats_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and exact p95 of amount per class."""
    return fraud.amount_stats_by_fraud(_tx(spark, data_dir))


def fraud_zero_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud rows leaving sender or receiver at zero."""
    return fraud.fraud_zero_balance(_tx(spark, data_dir))


def drain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p75/p90/p95/p99 of the absolute sender balance drain."""
    return fraud.drain_percentiles(_tx(spark, data_dir))


def approx_drain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch tail percentiles of the absolute drain."""
    return fraud.approx_drain_percentiles(_tx(spark, data_dir))


def fraud_given_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud fraction above each tail percentile of the drain."""
    return fraud.fraud_given_threshold(_tx(spark, data_dir))


def drain_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of rows whose drain exceeds 1 in absolute value."""
    return fraud.drain_inconsistency(_tx(spark, data_dir))


def balance_drain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All defined sender balance drains."""
    return fraud.balance_drain_values(_tx(spark, data_dir))


def balance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-fraud rows whose sender balance moved, with their fact ids."""
    return fraud.balance_anomalies(_tx(spark, data_dir))


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud metrics as (metric, value, group) rows."""
    return fraud.fraud_summary(_tx(spark, data_dir))


def drain_measures_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both definitions of balance drain compared per transaction type."""
    return fraud.drain_measures_by_type(_tx(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of simple fraud rules."""
    return fraud.fraud_rule_backtest(_tx(spark, data_dir))


# ---------------------------------------------------------------- complaints
def _complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.complaint_rows(spark, data_dir)


def complaint_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, product, issue and resolution of every kept complaint."""
    return complaints.complaint_details(_complaints(spark, data_dir))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per product and issue."""
    return complaints.issue_counts(_complaints(spark, data_dir))


def rank_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issue ranked within its product by count."""
    return complaints.rank_issues(_complaints(spark, data_dir))


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five issues of every product, ties kept."""
    return complaints.top_issues(_complaints(spark, data_dir))


def monthly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per product and year-month."""
    return complaints.monthly_complaints(_complaints(spark, data_dir))


def complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts for the two trend products, in report order."""
    return complaints.complaint_trend(_complaints(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint ids found on more than one export row."""
    return complaints.duplicate_complaint_ids(_complaints(spark, data_dir))


def company_complaint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint count, timeliness, relief and delay per company."""
    return complaints.company_complaint_scorecard(_complaints(spark, data_dir))


def canonical_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per case as the complaints table, and set all other rows aside."""
    root = work_path(spark, "complaints-table")
    states = _written(cases.case_states(_complaints(spark, data_dir)), "complaint-states")
    return complaint_sources.publish_cases(states, root)


def open_complaint_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases of each company that the later export answers, repeats or lacks."""
    return cases.open_complaint_followup(_complaints(spark, data_dir),
                                         tables.read_table(spark, data_dir, "complaint_updates"))


def issue_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per month against their usual number."""
    return cases.issue_surges(_complaints(spark, data_dir))


def complaints_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaints of the first export, with the later export merged into them."""
    root = work_path(spark, "complaints-upsert")
    kept = complaints.typed_complaints(complaints.kept_complaints(_complaints(spark, data_dir)))
    write_parquet(complaint_sources.latest_per_complaint(kept), f"{root}/current")
    update = complaints.kept_complaints(tables.read_table(spark, data_dir, "complaint_updates"))
    return complaint_sources.upsert_complaints(spark.read.parquet(f"{root}/current"), update, f"{root}/table")


# ---------------------------------------------------------------- macro
def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three macro series as one typed (series, date, value) table."""
    return macro.normalized_series(tables.series_tables(spark, data_dir))


def monthly_series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each macro series per month."""
    return macro.monthly_series_mean(normalize_series(spark, data_dir))


def monthly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step and type totals, each step read as a calendar month."""
    return macro.monthly_type_totals(_tx(spark, data_dir))


def monthly_cash_out_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """CASH_OUT rows per step-month."""
    return macro.monthly_cash_out_volume(_tx(spark, data_dir))


def monthly_transfer_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRANSFER amount per step-month."""
    return macro.monthly_transfer_amount(_tx(spark, data_dir))


def unemployment_vs_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CASH_OUT counts paired with the unemployment rate."""
    return macro.unemployment_vs_cash_out(_tx(spark, data_dir),
                                          tables.read_table(spark, data_dir, "unrate_obs"))


def fx_vs_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly TRANSFER amounts paired with every USD/EUR quote of the month."""
    return macro.fx_vs_transfer(_tx(spark, data_dir),
                                tables.read_table(spark, data_dir, "fx_obs"))


def macro_relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and regression for both macro cases."""
    return macro.macro_relationship_summary(
        _tx(spark, data_dir), tables.read_table(spark, data_dir, "unrate_obs"),
        tables.read_table(spark, data_dir, "fx_obs"))


def macro_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of monthly totals with macro series 0 to 12 months earlier."""
    return macro.macro_lag_correlations(
        _tx(spark, data_dir), tables.read_table(spark, data_dir, "unrate_obs"),
        tables.read_table(spark, data_dir, "fx_obs"))


# ---------------------------------------------------------------- distributions
def fit_log_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal fit of log(1 + amount) for TRANSFER and CASH_OUT."""
    return distributions.fit_log_normal(_tx(spark, data_dir))


def normal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted normal density on a 400-point grid per type."""
    return distributions.fitted_normal_curve(_tx(spark, data_dir))


def log_amount_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian KDE of log amount per type on a 200-point grid."""
    return distributions.log_amount_kde(_tx(spark, data_dir))


def drain_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the balance drain, empty bins kept."""
    return distributions.drain_histogram(_tx(spark, data_dir))


def drain_histogram_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain KDE scaled to the histogram's counts."""
    return distributions.drain_histogram_kde(_tx(spark, data_dir))


# ---------------------------------------------------------------- ingestion
def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed transactions dataset; return what was written."""
    dst = work_path(spark, "transactions") + "/transactions"
    transactions.ingest_transactions(
        transactions.read_raw_transactions(spark, tables.table_path(data_dir, "mobile_txns")), dst)
    return spark.read.parquet(dst)


def transform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transformed dataset (residual drain, log amount); return it."""
    dst = work_path(spark, "transactions-transformed") + "/transactions_transformed"
    write_parquet(transactions.transform_transactions(_tx(spark, data_dir)), dst)
    return spark.read.parquet(dst)


def raw_transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined and clean rows; return the quarantined rows."""
    base = work_path(spark, "transactions-quarantine")
    transactions.quarantine_transactions(_tx(spark, data_dir), f"{base}/rejected",
                                         f"{base}/clean")
    return spark.read.parquet(f"{base}/rejected")


def ingest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the kept complaints (lower-cased headers, rows unchanged); return them."""
    dst = work_path(spark, "complaints") + "/complaints"
    complaint_sources.ingest_complaints(_complaints(spark, data_dir), dst)
    return spark.read.parquet(dst)


def ingest_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the macro series as text partitioned by series; return row counts."""
    dst = work_path(spark, "macro-series") + "/series"
    return series.ingest_series(tables.series_tables(spark, data_dir), dst)


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions, macro series and complaints independently; return the manifest."""
    base = work_path(spark, "ingest-all")

    def load_transactions() -> int:
        raw = transactions.read_raw_transactions(spark, tables.table_path(data_dir, "mobile_txns"))
        return transactions.ingest_transactions(raw, f"{base}/transactions")

    def load_series() -> int:
        counts = series.ingest_series(tables.series_tables(spark, data_dir), f"{base}/series")
        return counts.agg(F.sum("n_rows")).first()[0]

    def load_complaints() -> int:
        return complaint_sources.ingest_complaints(_complaints(spark, data_dir),
                                                   f"{base}/complaints")

    return manifest.run_loads(spark, {"transactions": load_transactions,
                                      "macro_series": load_series,
                                      "complaints": load_complaints})


# ---------------------------------------------------------------- warehouse build
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the warehouse; return (table, n_rows)."""
    result = build.build_warehouse(_tx(spark, data_dir), work_path(spark, "warehouse"))
    return result.sizes


def load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the kept complaints; reload the typed table only if valid."""
    kept = complaints.kept_complaints(_complaints(spark, data_dir))
    return complaint_sources.load_complaints(kept, work_path(spark, "complaints-table"))


def account_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension of steps up to 372, merged with the accounts of later steps."""
    tx = _tx(spark, data_dir)
    root = work_path(spark, "dim-account")
    build.publish_dimension(warehouse.dim_account(tx.filter(F.col("step") <= 372)), root)
    return build.merge_account_dimension(tx.filter(F.col("step") > 372), root)


def _built(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    """The stored build of a data folder, which all checks share; written by the first."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return build.stored_warehouse(_tx(spark, data_dir), f"{checkpoint_root(spark)}/ledgerlens/builds/{name}")


def _stored_complaints(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Kept complaints as typed rows, repeated rows and ids included, written to ``folder``."""
    write_parquet(complaints.typed_complaints(complaints.kept_complaints(_complaints(spark, data_dir))), folder)
    return spark.read.parquet(folder)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse of steps up to 372, then the later steps loaded into it as a batch."""
    tx, root = _tx(spark, data_dir), work_path(spark, "warehouse")
    build.build_warehouse(tx.filter(F.col("step") <= 372), root)
    return build.load_batch(tx.filter(F.col("step") > 372), root)


def warehouse_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six tables, open them and four views to SQL, and count their rows."""
    root = work_path(spark, "warehouse")
    build.build_warehouse(_tx(spark, data_dir), root)
    _stored_complaints(spark, data_dir, f"{root}-complaints")
    version = current_version(spark, root)
    folders = {name: table_folders(spark, version, name) for name in schemas.WAREHOUSE_TABLES}
    return views.name_sizes(spark, views.open_to_sql(spark, {**folders, "complaints": [f"{root}-complaints"]}))


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse once, write every report from it, and list control totals."""
    folder = work_path(spark, "reports")
    wh = build.write_tables(_tx(spark, data_dir), f"{folder}/warehouse")
    return reports.write_reports(wh, _stored_complaints(spark, data_dir, f"{folder}/complaints"),
                                 tables.read_table(spark, data_dir, "unrate_obs"),
                                 tables.read_table(spark, data_dir, "fx_obs"), f"{folder}/reports")


def null_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a missing fraud label."""
    return quality.null_labels(warehouse.fact_rows(_tx(spark, data_dir)))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a negative amount."""
    return quality.negative_amounts(warehouse.fact_rows(_tx(spark, data_dir)))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose keys miss their dimension, per key."""
    wh = _built(spark, data_dir)
    return quality.foreign_key_violations(wh.fact_transactions, wh.tables())


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven quality checks of a build, in order."""
    return quality.quality_report(_built(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared PK, NOT NULL and FK rule."""
    return quality.constraint_violations(_built(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows against fact rows."""
    return quality.reconcile_source_counts(_tx(spark, data_dir))


# ---------------------------------------------------------------- accounts
def transfer_cashout_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRANSFER then CASH_OUT by the receiver within 24 steps."""
    return accounts.transfer_cashout_chains(_tx(spark, data_dir))


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by transfers, grouped into components."""
    return accounts.account_components(_tx(spark, data_dir))


def receiver_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over who-pays-whom edges."""
    return accounts.receiver_pagerank(_tx(spark, data_dir))


def receiver_pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts by the money they receive."""
    return accounts.receiver_pagerank_weighted(_tx(spark, data_dir))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every account sent and received, with how many partners, and when."""
    return profiles.account_profiles(_tx(spark, data_dir))


def canonical_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with unified spellings and collapsed copies; return it."""
    return _written(profiles.canonical_transactions(_tx(spark, data_dir)), "canonical-transactions")


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on steps up to 600, save the model, score later fact rows."""
    rows = fraud.fact_rows_with_ids(_tx(spark, data_dir))
    rows = materialize(rows)
    fitted = model.train_fraud_model(rows, model_path=work_path(spark, "fraud-model"))
    return model.score_transactions(fitted, rows)


# ---------------------------------------------------------------- streaming
def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the processed dataset; return what was written."""
    base = work_path(spark, "stream-ingest")
    stream = streams.read_transaction_stream(spark, tables.table_path(data_dir, "mobile_txns"))
    streams.ingest_stream(stream, f"{base}/transactions", f"{base}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{base}/transactions")


def stream_step_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running count, amount and frauds per step and type; return totals."""
    base = work_path(spark, "stream-counts")
    stream = streams.read_transaction_stream(spark, tables.table_path(data_dir, "mobile_txns"))
    streams.step_type_counter(stream, f"{base}/updates", f"{base}/checkpoint") \
        .awaitTermination()
    return streams.latest_by_key(spark, f"{base}/updates", ["step", "type"]).select(
        "step", "type", "transaction_count", "total_amount", "fraud_count")


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one alert per distinct alerting row; return alerts with copy counts."""
    base = work_path(spark, "stream-alerts")
    stream = streams.read_transaction_stream(spark, tables.table_path(data_dir, "mobile_txns"))
    for q in streams.fraud_alerts(stream, f"{base}/alerts", f"{base}/copies",
                                  f"{base}/checkpoint"):
        q.awaitTermination()
    return streams.alerts_with_copies(spark, f"{base}/alerts", f"{base}/copies")


# ---------------------------------------------------------------- derived columns
def complaint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: parsed id and date, month keys, product flags."""
    return derived.complaint_flags(_complaints(spark, data_dir))


def transaction_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact row: simulated time, log amount, drains, flags, ratio."""
    return derived.transaction_measures(_tx(spark, data_dir))


# ---------------------------------------------------------------- ordered values
def fraud_measure_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each transaction measure alone separates fraud, per type."""
    return fraud.fraud_measure_separation(_tx(spark, data_dir))


def log_normal_fit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of log amounts from their fitted curves, and of the two types."""
    return distributions.log_normal_fit_test(_tx(spark, data_dir))


def account_balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between successive steps of each account, and how many are broken."""
    return accounts.account_balance_continuity(_tx(spark, data_dir))


def macro_controlled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals regressed on all three macro series together."""
    return macro.macro_controlled_regression(_tx(spark, data_dir), normalize_series(spark, data_dir))
