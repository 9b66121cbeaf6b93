"""Reference SQL (DuckDB dialect) over the labelled tables.

These files read views ``labelled_calls`` (call rows with their labels and
score), ``enriched_calls`` and ``customer_insights`` besides the raw tables, and
state what the jobs downstream of labelling return. They check the relational
rules (grain, NULL handling, rounding, ordering). :func:`with_models` prefixes
them with the DuckDB statement of the labeller, so they run on the raw tables
alone.
"""

from __future__ import annotations

from pathlib import Path

from callpulse.plans import sql as raw_sql
from callpulse.plans.sql.labelled import (ENRICHED_FROM_LABELLED_SQL, LABELLED_CALLS_SQL,
                                          enriched_from_labelled_sql, labelled_calls_sql)

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def with_models(sql: str) -> str:
    """``sql`` over the raw tables: the labelled, enriched and insight tables are
    computed first, each once."""
    return (f"WITH labelled_calls AS MATERIALIZED ({LABELLED_CALLS_SQL}),\n"
            f"enriched_calls AS MATERIALIZED ({ENRICHED_FROM_LABELLED_SQL}),\n"
            f"customer_insights AS MATERIALIZED ({load('customer_insights')})\n"
            f"SELECT * FROM ({sql})")


def with_refreshed_models(sql: str) -> str:
    """``sql`` over the tables after both change feeds: the current calls and
    customers first, then the labelled, enriched and insight tables over them."""
    return (f"WITH applied_calls AS MATERIALIZED ({raw_sql.load('apply_call_updates')}),\n"
            f"applied_customers AS MATERIALIZED ({raw_sql.load('apply_customer_updates')}),\n"
            f"labelled_calls AS MATERIALIZED ({labelled_calls_sql('applied_calls')}),\n"
            f"enriched_calls AS MATERIALIZED ({enriched_from_labelled_sql('applied_customers')}),\n"
            f"customer_insights AS MATERIALIZED ({load('customer_insights')})\n"
            f"SELECT * FROM ({sql})")


def oracles() -> dict[str, str]:
    """Every job of this folder, plus the models themselves, as SQL over raw tables."""
    out = {name: with_models(load(name)) for name in names()}
    out["enrich_calls"] = with_models("SELECT * FROM enriched_calls")
    out["stream_enrich_calls"] = out["enrich_calls"]
    out["export_insights_csv"] = out["stream_refresh_insights"] = out["customer_insights"]
    out["refresh_enrichment"] = with_refreshed_models("SELECT * FROM enriched_calls")
    out["refresh_insights"] = with_refreshed_models("SELECT * FROM customer_insights")
    from callpulse.plans.sql.enriched.changes import INSIGHTS_CHANGE_REPORT_SQL
    out["insights_change_report"] = INSIGHTS_CHANGE_REPORT_SQL
    return out
