"""Consumer complaints: product filter, typed load, counts, ranks and trends.

The export is all text. Ingestion keeps complaints whose product mentions a
credit card or a checking or savings account (ignoring case); the trend view
then keeps exactly two product names. Both predicates are kept on purpose:
longer product names reach the counts and ranks but not the trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import lowercase_columns, resolve_columns
from ledgerlens.functions.parsing import lenient_date, whole_number
from ledgerlens.operators.ranking import rank_within

# Substrings (compared in lower case) that select the complaints analysed.
PRODUCT_TERMS = ("credit card", "checking or savings")
# Exact product names of the monthly trend.
TREND_PRODUCTS = ("Credit card", "Checking or savings account")
TOP_ISSUES = 5


def product_filter(col: str = "product", terms=PRODUCT_TERMS) -> F.Column:
    p = F.lower(F.col(col))
    cond = F.lit(False)
    for t in terms:
        cond = cond | p.contains(t)
    return F.col(col).isNotNull() & cond


def kept_complaints(raw: DataFrame, terms=PRODUCT_TERMS) -> DataFrame:
    """Export rows with lower-cased headers whose product matches ``terms``."""
    df = lowercase_columns(raw)
    return df.filter(product_filter("product", terms))


KEPT_SQL = """kept AS (
    SELECT * FROM complaint_rows
    WHERE lower(product) LIKE '%credit card%' OR lower(product) LIKE '%checking or savings%')"""


def lenient_date_sql(col: str) -> str:
    """SQL twin of :func:`ledgerlens.functions.parsing.lenient_date`."""
    return (f"CAST(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN try_strptime({col}, '%m/%d/%Y') "
            f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') "
            f"THEN try_strptime({col}, '%m/%d/%y') END AS DATE)")


def whole_number_sql(col: str) -> str:
    d = f"try_cast({col} AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST(floor({d}) AS BIGINT) END"


def complaint_details(raw: DataFrame) -> DataFrame:
    kept = kept_complaints(raw)
    return kept.select(whole_number("complaint_id").alias("complaint_id"),
                       F.coalesce("product", F.lit("")).alias("product"),
                       F.coalesce("issue", F.lit("")).alias("issue"),
                       F.coalesce("company_response_to_consumer", F.lit("")).alias("resolution"))


COMPLAINT_DETAILS_SQL = f"""WITH {KEPT_SQL}
SELECT {whole_number_sql('complaint_id')} AS complaint_id, coalesce(product, '') AS product,
       coalesce(issue, '') AS issue, coalesce(company_response_to_consumer, '') AS resolution
FROM kept"""


def issue_counts(raw: DataFrame) -> DataFrame:
    return (kept_complaints(raw)
            .groupBy("product", F.coalesce("issue", F.lit("")).alias("issue"))
            .agg(F.count(F.lit(1)).alias("issue_count")))


ISSUE_COUNTS_SQL = f"""WITH {KEPT_SQL}
SELECT product, coalesce(issue, '') AS issue, count(*) AS issue_count
FROM kept GROUP BY product, coalesce(issue, '')"""


def rank_issues(raw: DataFrame) -> DataFrame:
    """Every issue ranked within its product by count; ties share a rank."""
    return rank_within(issue_counts(raw), ["product"], "issue_count", "issue_rank")


RANK_ISSUES_SQL = f"""WITH {KEPT_SQL},
c AS (SELECT product, coalesce(issue, '') AS issue, count(*) AS issue_count
      FROM kept GROUP BY product, coalesce(issue, ''))
SELECT *, CAST(rank() OVER (PARTITION BY product ORDER BY issue_count DESC) AS INTEGER)
       AS issue_rank FROM c"""


def top_issues(raw: DataFrame, k: int = TOP_ISSUES) -> DataFrame:
    """Issues ranked at most ``k`` in every product (ties can exceed k rows)."""
    return rank_issues(raw).filter(F.col("issue_rank") <= k)


TOP_ISSUES_SQL = f"""SELECT * FROM ({RANK_ISSUES_SQL}) WHERE issue_rank <= 5"""


def monthly_complaints(raw: DataFrame) -> DataFrame:
    kept = kept_complaints(raw)
    ym = F.date_format(lenient_date("date_received"), "yyyy-MM")
    return kept.groupBy("product", ym.alias("year_month")).agg(
        F.count(F.lit(1)).alias("complaint_count"))


MONTHLY_COMPLAINTS_SQL = f"""WITH {KEPT_SQL}
SELECT product, strftime({lenient_date_sql('date_received')}, '%Y-%m') AS year_month,
       count(*) AS complaint_count
FROM kept GROUP BY ALL"""


def complaint_trend(raw: DataFrame, products=TREND_PRODUCTS) -> DataFrame:
    kept = kept_complaints(raw).filter(F.col("product").isin(*products))
    month = F.trunc(lenient_date("date_received"), "month")
    return (kept.groupBy("product", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("complaint_count"))
            .orderBy(F.asc("product"), F.asc_nulls_last("month")))


COMPLAINT_TREND_SQL = f"""WITH {KEPT_SQL}
SELECT product, CAST(date_trunc('month', {lenient_date_sql('date_received')}) AS DATE) AS month,
       count(*) AS complaint_count
FROM kept WHERE product IN ('Credit card', 'Checking or savings account')
GROUP BY ALL ORDER BY product, month NULLS LAST"""


def duplicate_keys(df: DataFrame, key: str, parsed: F.Column | None = None) -> DataFrame:
    """Keys found on two or more rows, with the number of rows; NULL keys ignored."""
    k = parsed if parsed is not None else F.col(key)
    return (df.select(k.alias(key)).filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def duplicate_complaint_ids(raw: DataFrame) -> DataFrame:
    return duplicate_keys(raw, "complaint_id", whole_number("complaint_id"))


DUPLICATE_COMPLAINT_IDS_SQL = f"""SELECT complaint_id, count(*) AS n FROM (
    SELECT {whole_number_sql('complaint_id')} AS complaint_id FROM complaint_rows)
WHERE complaint_id IS NOT NULL GROUP BY complaint_id HAVING count(*) > 1"""


def typed_complaints(kept: DataFrame) -> DataFrame:
    """Resolve the eight warehouse columns by name, coerce id and date, fill text."""
    cols = resolve_columns(kept, schemas.COMPLAINT_SOURCES)
    out = cols.select(
        whole_number("complaint_id").alias("complaint_id"),
        lenient_date("date_received").alias("date_received"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in
          ["product", "sub_product", "issue", "company", "state", "resolution"]])
    return out


def complaint_checks(typed: DataFrame) -> DataFrame:
    """(check, violations, passed) for NULL ids and ids on more than one row."""
    ids = typed.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = ids.agg(
        F.coalesce(F.sum(F.when(F.col("complaint_id").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_complaint_id"),
        F.count_if(F.col("complaint_id").isNotNull() & (F.col("_n") > 1))
        .alias("duplicate_complaint_id"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("null_complaint_id").alias("check"),
                 F.col("null_complaint_id").alias("violations")),
        F.struct(F.lit("duplicate_complaint_id").alias("check"),
                 F.col("duplicate_complaint_id").alias("violations"))))).withColumn(
        "passed", F.col("violations") == 0)


COMPLAINT_CHECKS_SQL = f"""WITH {KEPT_SQL},
ids AS (SELECT {whole_number_sql('complaint_id')} AS id FROM kept),
g AS (SELECT id, count(*) AS n FROM ids GROUP BY id)
SELECT 'null_complaint_id' AS "check", CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT)
       AS violations, coalesce(sum(n) FILTER (WHERE id IS NULL), 0) = 0 AS passed FROM g
UNION ALL
SELECT 'duplicate_complaint_id', count(*) FILTER (WHERE id IS NOT NULL AND n > 1),
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) = 0 FROM g"""


INGEST_COMPLAINTS_SQL = f"WITH {KEPT_SQL} SELECT * FROM kept"


RELIEF = ("Closed with monetary relief", "Closed with non-monetary relief")


def company_complaint_scorecard(raw: DataFrame) -> DataFrame:
    """Per company: complaints, shares answered in time and with relief, and the mean
    days until the company had the complaint. Spellings that differ in case or
    surrounding spaces are one company."""
    days = F.datediff(lenient_date("date_sent_to_company"), lenient_date("date_received"))
    share = lambda rows: F.count_if(rows) * 100 / F.count(F.lit(1))
    return kept_complaints(raw).groupBy(F.upper(F.trim("company")).alias("company")).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        share(F.col("timely_response") == "Yes").alias("timely_pct"),
        share(F.col("company_response_to_consumer").isin(*RELIEF)).alias("relief_pct"),
        F.avg(days).alias("mean_days_to_company"))


COMPANY_COMPLAINT_SCORECARD_SQL = f"""WITH {KEPT_SQL}
SELECT upper(trim(company, ' ')) AS company, count(*) AS complaint_count,
       100.0 * count(*) FILTER (WHERE timely_response = 'Yes') / count(*) AS timely_pct,
       100.0 * count(*) FILTER (WHERE company_response_to_consumer IN
           ('Closed with monetary relief', 'Closed with non-monetary relief')) / count(*) AS relief_pct,
       avg({lenient_date_sql('date_sent_to_company')} - {lenient_date_sql('date_received')}) AS mean_days_to_company
FROM kept GROUP BY 1"""
