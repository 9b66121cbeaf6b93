-- The twenty highest-spending customers trending down.
SELECT row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id)::BIGINT AS rank,
       customer_id, customer_name, loyalty_tier, total_spend, avg_sentiment_score, latest_call_category,
       last_negative_category
FROM customer_insights WHERE sentiment_trend = 'TRENDING DOWN'
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 20
