-- Per customer and month, with the change from the latest earlier month that has a mean.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s
           FROM enriched_calls WHERE customer_id IS NOT NULL AND call_date IS NOT NULL),
m AS (SELECT customer_id, date_trunc('month', call_date)::DATE AS month, count(*)::BIGINT AS calls,
             CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
               ::DECIMAL(4,2) AS avg_sentiment,
             (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_calls
      FROM e GROUP BY 1, 2)
SELECT customer_id, month, calls, avg_sentiment, negative_calls,
       (avg_sentiment - (SELECT p.avg_sentiment FROM m p
                         WHERE p.customer_id = m.customer_id AND p.month < m.month AND p.avg_sentiment IS NOT NULL
                         ORDER BY p.month DESC LIMIT 1))::DECIMAL(5,2) AS change_from_prior
FROM m
