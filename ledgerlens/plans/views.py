"""The stored warehouse as SQL.

:func:`open_to_sql` gives analysts the five warehouse tables, the complaints table and
four views in ``spark.sql``. The views are SQL over the stored tables:

* ``v_monthly_volume`` - amount and count per type and ``sim_day / 30`` bucket
* ``v_fraud_by_type`` - count, fraud count and fraud fraction per type id
* ``v_monthly_complaints`` - complaints per product and ``yyyy-MM``
* ``v_balance_anomalies`` - non-fraud facts whose sender balance moved
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import quoted
from ledgerlens.operators.sizing import broadcast_if_small


def with_time(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows with their simulated day, week and hour (inner join on step)."""
    return fact.join(broadcast_if_small(time), "step")


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    return child.join(keys, child[fk] == keys["_pk"], "left_anti")


def sort_report(df: DataFrame, keys) -> DataFrame:
    """Ascending sort with NULL last, the order reports are read in."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


# ``{home}`` stands for the database of the tables.
VIEWS = {
    "v_monthly_volume": """SELECT transaction_type_id, sim_day / 30 AS sim_month, sum(amount) AS total_amount,
       count(*) AS transaction_count
FROM {home}fact_transactions JOIN {home}dim_time USING (step) GROUP BY transaction_type_id, sim_day / 30""",
    "v_fraud_by_type": """SELECT transaction_type_id, count(*) AS total_count, count_if(is_fraud) AS fraud_count,
       count_if(is_fraud) / count(*) AS fraud_rate
FROM {home}fact_transactions GROUP BY transaction_type_id""",
    "v_monthly_complaints": """SELECT product, date_format(date_received, 'yyyy-MM') AS year_month,
       count(*) AS complaint_count
FROM {home}complaints GROUP BY product, date_format(date_received, 'yyyy-MM')""",
    "v_balance_anomalies": """SELECT transaction_id, amount, balance_drain, is_fraud
FROM {home}fact_transactions WHERE NOT is_fraud AND abs(balance_drain) > 0.01D""",
}


def _files(folder: str) -> str:
    return "SELECT * FROM parquet.`" + folder.replace("`", "``") + "`"


def open_to_sql(spark: SparkSession, folders: dict[str, list[str]], database: str | None = None) -> dict[str, str]:
    """Make stored tables and the views over them known to SQL.

    ``folders`` lists the folders of each table (see
    :func:`ledgerlens.sources.files.table_folders`). Without ``database`` the names
    last as long as the session; with it they go into that database of the catalog,
    where other sessions find them. Call it again after a load, since a view keeps to
    the files it was made for. Returns the kind of each name, ``table`` or ``view``.
    """
    scope, home = "TEMPORARY VIEW", ""
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        scope, home = "VIEW", f"{quoted(database)}."
    for name, parts in folders.items():
        spark.sql(f"CREATE OR REPLACE {scope} {home}{name} AS " + " UNION ALL ".join(map(_files, parts)))
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE {scope} {home}{name} AS " + query.format(home=home))
    return {**dict.fromkeys(folders, "table"), **dict.fromkeys(VIEWS, "view")}


def name_sizes(spark: SparkSession, kinds: dict[str, str]) -> DataFrame:
    """(name, kind, n_rows) of names that SQL knows."""
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS n_rows FROM {name}" for name, kind in kinds.items()))
