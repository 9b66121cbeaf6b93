"""Reference SQL for the insights change report: customer insights over the raw
tables against customer insights after both change feeds, compared per customer."""

from __future__ import annotations

from callpulse.plans import sql as raw_sql
from callpulse.plans.sql.enriched import load
from callpulse.plans.sql.labelled import enriched_from_labelled_sql, labelled_calls_sql
from callpulse.sources.schemas import CUSTOMER_INSIGHTS


def _build() -> str:
    insights = load("customer_insights")
    cols = [f.name for f in CUSTOMER_INSIGHTS.fields if f.name != "customer_id"]
    diffs = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in cols)
    changed = f"list_filter([{diffs}], lambda v: v IS NOT NULL)"
    return f"""
WITH labelled_calls AS MATERIALIZED ({labelled_calls_sql()}),
enriched_calls AS MATERIALIZED ({enriched_from_labelled_sql()}),
before_insights AS MATERIALIZED ({insights}),
applied_calls AS MATERIALIZED ({raw_sql.load('apply_call_updates')}),
applied_customers AS MATERIALIZED ({raw_sql.load('apply_customer_updates')}),
labelled_after AS MATERIALIZED ({labelled_calls_sql('applied_calls')}),
enriched_after AS MATERIALIZED ({enriched_from_labelled_sql('applied_customers', 'labelled_after')}),
after_insights AS MATERIALIZED ({insights.replace('FROM enriched_calls', 'FROM enriched_after')}),
paired AS (
  SELECT coalesce(b.customer_id, f.customer_id) AS customer_id, b.customer_id IS NULL AS added,
         f.customer_id IS NULL AS removed, {changed} AS cols
  FROM before_insights b FULL OUTER JOIN after_insights f ON b.customer_id = f.customer_id)
SELECT customer_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM paired WHERE added OR removed OR len(cols) > 0
"""


INSIGHTS_CHANGE_REPORT_SQL = _build()
