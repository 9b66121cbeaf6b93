-- Negative calls per category in the month of the latest call date.
WITH m AS (SELECT date_trunc('month', max(call_date)) AS month FROM enriched_calls),
c AS (SELECT call_category FROM enriched_calls, m
      WHERE overall_sentiment = 'negative' AND date_trunc('month', call_date) = m.month),
g AS (SELECT call_category, count(*)::BIGINT AS complaint_count FROM c GROUP BY call_category)
SELECT row_number() OVER (ORDER BY complaint_count DESC, call_category)::BIGINT AS rank, call_category, complaint_count,
       complaint_count::DOUBLE / (SELECT count(*) FROM c) AS share
FROM g WHERE call_category IS NOT NULL
