-- Complaints and their share of calls per tier and month.
SELECT date_trunc('month', call_date)::DATE AS month, loyalty_tier,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS complaints, count(*)::BIGINT AS calls,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::DOUBLE / count(*) AS complaint_share
FROM enriched_calls WHERE call_date IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE overall_sentiment = 'negative') > 0
