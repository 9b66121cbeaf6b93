-- Volume, rounded mean sentiment and complaints per category and month.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls)
SELECT date_trunc('month', call_date)::DATE AS month, call_category, count(*)::BIGINT AS total_calls,
       CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
         ::DECIMAL(4,2) AS avg_sentiment,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_call_count
FROM e WHERE call_date IS NOT NULL AND call_category IS NOT NULL GROUP BY 1, 2
