-- Top 10 customers by positive calls, then mean sentiment (NULL last), then id.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s
           FROM enriched_calls WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, min(customer_name) AS customer_name,
             (count(*) FILTER (WHERE overall_sentiment = 'positive'))::BIGINT AS positive_call_count,
             CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
               ::DECIMAL(4,2) AS avg_sentiment,
             count(*)::BIGINT AS total_calls
      FROM e GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY positive_call_count DESC, avg_sentiment DESC NULLS LAST, customer_id)::BIGINT AS rank,
       customer_id, customer_name, positive_call_count, avg_sentiment, total_calls
FROM g ORDER BY positive_call_count DESC, avg_sentiment DESC NULLS LAST, customer_id LIMIT 10
