-- Calls and complaints per call day and category, over call rows (no customer join).
SELECT call_date, call_category, count(*)::BIGINT AS calls,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_calls
FROM labelled_calls GROUP BY call_date, call_category
