"""Complaints as cases: one trustworthy row each, their progress between exports, and
issues that suddenly became more frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import lenient_date, whole_number
from ledgerlens.plans.complaints import (KEPT_SQL, kept_complaints, lenient_date_sql, typed_complaints,
                                         whole_number_sql)

OPEN = "In progress"


def case_states(raw: DataFrame) -> DataFrame:
    """Every kept complaint as typed, with ``n_rows`` (copies of it), ``case_rows`` (rows
    of its id) and ``accepted``: whether it alone is left for its id.

    An open row is an older state of a case that also has a row with another
    resolution. Rows without an id, and ids with several different rows left, are not
    accepted. Copies are counted first, so that only distinct rows are gathered per id.
    """
    typed = typed_complaints(kept_complaints(raw))
    distinct = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    opened = F.col("resolution") == OPEN
    ids = distinct.groupBy(F.col("complaint_id").alias("_id")).agg(
        F.sum("n_rows").alias("case_rows"), F.count(F.lit(1)).alias("_all"), F.count_if(~opened).alias("_closed"))
    current = ~opened | (F.col("_closed") == 0)
    left = F.when(F.col("_closed") > 0, F.col("_closed")).otherwise(F.col("_all"))
    return (distinct.join(ids, F.col("complaint_id").eqNullSafe(F.col("_id")))
            .withColumn("accepted", F.col("complaint_id").isNotNull() & current & (left == 1))
            .drop("_id", "_all", "_closed"))


def canonical_complaints(states: DataFrame) -> DataFrame:
    """The accepted row of each case, with the number of export rows of the case."""
    return states.filter("accepted").drop("accepted", "n_rows").withColumnRenamed("case_rows", "n_rows")


CANONICAL_COMPLAINTS_SQL = f"""WITH {KEPT_SQL},
typed AS (SELECT {whole_number_sql('complaint_id')} AS complaint_id, {lenient_date_sql('date_received')} AS date_received,
                 coalesce(product, '') AS product, coalesce(sub_product, '') AS sub_product,
                 coalesce(issue, '') AS issue, coalesce(company, '') AS company, coalesce(state, '') AS state,
                 coalesce(company_response_to_consumer, '') AS resolution FROM kept),
counted AS (SELECT *, count(*) OVER (PARTITION BY complaint_id) AS n_rows,
                   count(*) FILTER (WHERE resolution <> 'In progress') OVER (PARTITION BY complaint_id) AS closed
            FROM typed WHERE complaint_id IS NOT NULL),
left_over AS (SELECT DISTINCT * EXCLUDE (closed) FROM counted WHERE resolution <> 'In progress' OR closed = 0)
SELECT * FROM left_over WHERE complaint_id IN (SELECT complaint_id FROM left_over GROUP BY 1 HAVING count(*) = 1)"""


def open_complaint_followup(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What became of each company's open cases by a later export.

    A case is open if all its kept rows in the earlier export are. Each export is
    reduced to one row per case before they are joined.
    """
    response = F.col("company_response_to_consumer")
    case = whole_number("complaint_id").alias("complaint_id")
    opened = (kept_complaints(earlier).select(case, response, F.upper(F.trim("company")).alias("company"))
              .filter("complaint_id is not null").groupBy("complaint_id")
              .agg(F.collect_set("company").alias("companies"),
                   F.bool_and(F.coalesce(response == OPEN, F.lit(False))).alias("open"))
              .filter("open"))
    answers = (later.select(case, response).filter("complaint_id is not null").groupBy("complaint_id")
               .agg(F.bool_or(F.coalesce(response != OPEN, F.lit(False))).alias("answered")))
    state = F.col("answered")
    return (opened.join(answers, "complaint_id", "left")
            .select(F.explode("companies").alias("company"), "answered").groupBy("company")
            .agg(F.count(F.lit(1)).alias("n_open"), F.count_if(state).alias("n_answered"),
                 F.count_if(~state).alias("n_still_open"), F.count_if(state.isNull()).alias("n_not_reported")))


OPEN_COMPLAINT_FOLLOWUP_SQL = f"""WITH {KEPT_SQL},
e AS (SELECT {whole_number_sql('complaint_id')} AS id, upper(trim(company, ' ')) AS company,
             coalesce(company_response_to_consumer = 'In progress', false) AS open FROM kept),
o AS (SELECT DISTINCT id, company FROM e
      WHERE id IN (SELECT id FROM e WHERE id IS NOT NULL GROUP BY id HAVING bool_and(open))),
l AS (SELECT {whole_number_sql('complaint_id')} AS id,
             bool_or(coalesce(company_response_to_consumer <> 'In progress', false)) AS answered
      FROM complaint_updates GROUP BY 1)
SELECT company, count(*) AS n_open, count(*) FILTER (WHERE answered) AS n_answered,
       count(*) FILTER (WHERE NOT answered) AS n_still_open, count(*) FILTER (WHERE answered IS NULL) AS n_not_reported
FROM o LEFT JOIN l USING (id) GROUP BY company"""


def issue_surges(raw: DataFrame, months: int = 12) -> DataFrame:
    """Complaints per product, issue and month against the mean of the months before.

    Each month's count is handed on to the ``months`` months that it is usual for, and
    one aggregation sums them up; so months without complaints count as 0 and no
    issue's history is gathered in one place.
    """
    month = F.trunc(lenient_date("date_received"), "month").alias("month")
    counts = (kept_complaints(raw).select("product", "issue", month).filter("month is not null")
              .groupBy("product", "issue", "month").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.select("product", "issue", "n", "month", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("after"))
    own = F.col("after") == 0
    sums = spread.groupBy("product", "issue", F.add_months("month", F.col("after")).alias("month")).agg(
        F.sum(F.when(own, F.col("n"))).alias("complaint_count"),
        F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias("before")).filter("complaint_count is not null")
    first = counts.agg(F.min("month")).scalar()
    usual = F.when(F.add_months("month", F.lit(-months)) >= first, F.col("before") / F.lit(months))
    return sums.select("product", "issue", "month", "complaint_count", usual.alias("usual_count")).withColumn(
        "surge", F.try_divide(F.col("complaint_count").cast("double"), F.col("usual_count")))


ISSUE_SURGES_SQL = f"""WITH {KEPT_SQL},
d AS (SELECT product, issue, CAST(date_trunc('month', {lenient_date_sql('date_received')}) AS DATE) AS month FROM kept),
c AS (SELECT product, issue, month, count(*) AS complaint_count FROM d WHERE month IS NOT NULL GROUP BY ALL),
u AS (SELECT c.*, CASE WHEN CAST(c.month - INTERVAL 12 MONTH AS DATE) >= (SELECT min(month) FROM c) THEN
             coalesce((SELECT sum(b.complaint_count) FROM c b WHERE b.product IS NOT DISTINCT FROM c.product
                       AND b.issue IS NOT DISTINCT FROM c.issue AND b.month < c.month
                       AND b.month >= CAST(c.month - INTERVAL 12 MONTH AS DATE)), 0) / 12 END AS usual_count FROM c)
SELECT *, complaint_count / nullif(usual_count, 0) AS surge FROM u"""
