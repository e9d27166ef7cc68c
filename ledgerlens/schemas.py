"""Schemas, column aliases and the warehouse constraint specification."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# Transaction log as exported (camel-case headers).
RAW_TRANSACTIONS = StructType([
    StructField("step", IntegerType()),
    StructField("type", StringType()),
    StructField("amount", DoubleType()),
    StructField("nameOrig", StringType()),
    StructField("oldbalanceOrg", DoubleType()),
    StructField("newbalanceOrig", DoubleType()),
    StructField("nameDest", StringType()),
    StructField("oldbalanceDest", DoubleType()),
    StructField("newbalanceDest", DoubleType()),
    StructField("isFraud", IntegerType()),
    StructField("isFlaggedFraud", IntegerType()),
])

# Processed transactions: the same columns with snake-case names.
TRANSACTION_COLUMNS = [
    "step", "type", "amount", "name_orig", "oldbalance_org", "newbalance_orig",
    "name_dest", "oldbalance_dest", "newbalance_dest", "is_fraud", "is_flagged_fraud",
]

COMPLAINT_EXPORT_COLUMNS = [
    "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company_public_response", "company", "state",
    "zip_code", "tags", "consumer_consent_provided", "submitted_via",
    "date_sent_to_company", "company_response_to_consumer", "timely_response",
    "consumer_disputed", "complaint_id",
]

RAW_COMPLAINTS = StructType([StructField(c, StringType()) for c in COMPLAINT_EXPORT_COLUMNS])

SERIES_TABLES = {"UNRATE": "unrate_obs", "CPIAUCSL": "cpi_obs", "DEXUSEU": "fx_obs"}

LANDED = {
    "mobile_txns": RAW_TRANSACTIONS,
    "complaint_rows": RAW_COMPLAINTS,
    "complaint_updates": RAW_COMPLAINTS,
}

# Columns of the complaints table and the export columns that they come from.
COMPLAINT_SOURCES = {c: c for c in ["complaint_id", "date_received", "product", "sub_product",
                                    "issue", "company", "state"]}
COMPLAINT_SOURCES["resolution"] = "company_response_to_consumer"

# Macro series: date column candidates and value aliases per target name.
SERIES_DATE_COLUMNS = ["DATE", "date", "observation_date"]
SERIES_VALUE_ALIASES = {
    "unemployment_rate": ["UNRATE", "UNEMPLOY", "UNEMPLOYMENT", "unrate"],
    "cpi": ["CPIAUCSL", "CPI", "cpi", "cpi_aucsl"],
    "usd_eur": ["DEXUSEU", "USD_EUR", "EXUSEU", "dexuseu"],
}
# Which landed series feeds which target.
SERIES_TARGETS = {"UNRATE": "unemployment_rate", "CPIAUCSL": "cpi", "DEXUSEU": "usd_eur"}

# Declared warehouse rules: (table, kind, column, referenced table, referenced column).
CONSTRAINTS = [
    ("dim_transaction_type", "pk", "transaction_type_id", None, None),
    ("dim_account_type", "pk", "account_type_id", None, None),
    ("dim_account_type", "not_null", "type_name", None, None),
    ("dim_account", "pk", "account_id", None, None),
    ("dim_account", "fk", "account_type_id", "dim_account_type", "account_type_id"),
    ("dim_time", "pk", "step", None, None),
    ("fact_transactions", "pk", "transaction_id", None, None),
    ("fact_transactions", "not_null", "step", None, None),
    ("fact_transactions", "not_null", "sender_account_id", None, None),
    ("fact_transactions", "not_null", "receiver_account_id", None, None),
    ("fact_transactions", "not_null", "amount", None, None),
    ("fact_transactions", "fk", "transaction_type_id", "dim_transaction_type", "transaction_type_id"),
    ("fact_transactions", "fk", "step", "dim_time", "step"),
    ("fact_transactions", "fk", "sender_account_id", "dim_account", "account_id"),
    ("fact_transactions", "fk", "receiver_account_id", "dim_account", "account_id"),
]

WAREHOUSE_TABLES = ["dim_transaction_type", "dim_account_type", "dim_account", "dim_time",
                    "fact_transactions"]
