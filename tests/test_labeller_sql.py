"""The Spark labeller and its DuckDB statement agree row for row."""

import pytest

from callpulse.functions.labels import add_sentiment_score
from callpulse.operators.enrich import label_calls
from callpulse.plans.common import raw
from callpulse.plans.sql.enriched import oracles
from callpulse.plans.sql.labelled import LABELLED_CALLS_SQL
from tests.helpers import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_labels_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of(label_calls(raw(spark, data_dir, "call_transcripts")))
    want = sql_rows(duck(data_dir), f"SELECT call_id, customer_id, call_date, transcript, overall_sentiment, "
                                    f"call_category FROM ({LABELLED_CALLS_SQL})")
    assert_same(got, want)


@pytest.mark.parametrize("which", ["odd"])
def test_scores_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of(add_sentiment_score(raw(spark, data_dir, "call_transcripts").select("call_id", "transcript")))
    want = sql_rows(duck(data_dir), f"SELECT call_id, transcript, score FROM ({LABELLED_CALLS_SQL})")
    assert_same(got, want)
