-- Call metrics by category, NULL its own group.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls)
SELECT call_category, count(call_id)::BIGINT AS total_calls,
       CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
         ::DECIMAL(4,2) AS avg_sentiment,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_call_count,
       (count(*) FILTER (WHERE overall_sentiment = 'positive'))::BIGINT AS positive_call_count
FROM e GROUP BY call_category
