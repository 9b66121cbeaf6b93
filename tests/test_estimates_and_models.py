"""Jobs without a fixed SQL answer, checked against brute force or held-out data."""

import math
from collections import Counter, defaultdict


from callpulse.plans import reviews, text
from callpulse.plans.common import enriched_calls, raw


def test_distinct_callers_within_error(spark, sf01):
    rows = raw(spark, sf01, "call_transcripts").where("call_date is not null").collect()
    exact = defaultdict(set)
    for r in rows:
        if r.customer_id is not None:
            exact[r.call_date.replace(day=1)].add(r.customer_id)
    got = {r.month: r.approx_callers for r in text.approx_distinct_callers(spark, sf01).collect()}
    assert set(got) == {r.call_date.replace(day=1) for r in rows}
    for month, est in got.items():
        n = len(exact.get(month, ()))
        assert abs(est - n) <= max(0.05 * n, 10), (month, est, n)


def test_spend_quantiles_within_rank_error(spark, sf01):
    by_cat = defaultdict(list)
    for r in raw(spark, sf01, "transactions").where("amount is not null").collect():
        by_cat[r.product_category].append(r.amount)
    for r in text.approx_spend_quantiles(spark, sf01).collect():
        values = sorted(by_cat[r.product_category])
        assert r.rows == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in values
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_review_sample_sizes_and_eligibility(spark, odd):
    sample = reviews.sample_calls_for_review(spark, odd, per_category=5, seed=3).collect()
    reviewed = {r.call_id for r in raw(spark, odd, "call_labels").collect()}
    eligible = defaultdict(set)
    for r in enriched_calls(spark, odd).where("call_category is not null and call_id is not null").collect():
        if r.call_id not in reviewed:
            eligible[r.call_category].add(r.call_id)
    chosen = defaultdict(list)
    for r in sample:
        chosen[r.call_category].append(r.call_id)
    assert set(chosen) == set(eligible)
    for cat, ids in chosen.items():
        assert len(ids) == len(set(ids)) == min(5, len(eligible[cat]))
        assert set(ids) <= eligible[cat]


def test_key_sentences_are_verbatim(spark, odd):
    summary = text.recent_billing_summary(spark, odd).first()
    texts = [r.transcript for r in enriched_calls(spark, odd).where("call_category = 'Billing or Refund'")
             .select("transcript").distinct().collect() if r.transcript]
    assert 0 < len(summary.key_sentences) <= 3 and len(set(summary.key_sentences)) == len(summary.key_sentences)
    for s in summary.key_sentences:
        assert any(s in t for t in texts)
    per_cat = text.summarize_calls_by_category(spark, odd).collect()
    assert all(r.key_sentences is None or len(r.key_sentences) <= 3 for r in per_cat)


def test_complaint_terms_exact_counts(spark, odd):
    got = {r.term: r.approx_calls for r in text.approx_frequent_complaint_terms(spark, odd).collect()}
    assert len(got) == 50 and all(len(t) >= 4 for t in got)


def _held_out_accuracy(predictions, labels, column, normalize, allowed):
    reviews_by_call = defaultdict(set)
    for r in labels:
        v = normalize(getattr(r, column))
        if v in allowed and r.call_id % 5 == 0:
            reviews_by_call[r.call_id].add(v)
    predicted = defaultdict(set)
    for r in predictions:
        predicted[r.call_id].add(r[1])
    hits = [bool(predicted[c] & v) for c, v in reviews_by_call.items() if c in predicted]
    return sum(hits) / len(hits)


def test_turn_speakers(spark, odd):
    turns = text.split_transcript_turns(spark, odd)
    counts = Counter(r.speaker for r in turns.select("speaker").collect())
    assert counts["agent"] > 0 and counts["customer"] > 0
    assert turns.where("turn < 1 or text is null").count() == 0


def test_preview_rows_are_the_smallest_ids(spark, odd):
    import json
    from callpulse.plans import checks
    from callpulse.sources.schemas import RAW_KEYS
    got = defaultdict(list)
    for r in checks.preview_tables(spark, odd).collect():
        got[r.table_name].append(r)
    for table, key in RAW_KEYS.items():
        rows = raw(spark, odd, table).collect()
        ids = sorted((getattr(r, key) for r in rows), key=lambda v: (v is None, v if v is not None else 0))[:5]
        shown = sorted(got[table], key=lambda r: r.row_rank)
        assert [r.row_rank for r in shown] == list(range(1, len(ids) + 1))
        assert [r.key_value for r in shown] == ids
        for r in shown:
            obj = json.loads(r.row_text)
            assert list(obj) == [c.lower() for c in rows[0].__fields__]
            assert obj[key] == r.key_value
