-- The category with the lowest rounded mean sentiment (ties by name).
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls),
g AS (SELECT call_category,
             CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
               ::DECIMAL(4,2) AS avg_sentiment,
             count(*)::BIGINT AS total_calls
      FROM e WHERE call_category IS NOT NULL GROUP BY call_category)
SELECT row_number() OVER (ORDER BY avg_sentiment, call_category)::BIGINT AS rank, call_category, avg_sentiment, total_calls
FROM g WHERE avg_sentiment IS NOT NULL ORDER BY avg_sentiment, call_category LIMIT 1
