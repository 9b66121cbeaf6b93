-- The ten customers with the most complaints.
SELECT row_number() OVER (ORDER BY negative_call_count DESC, avg_sentiment_score ASC NULLS LAST, customer_id)::BIGINT AS rank,
       customer_id, customer_name, negative_call_count, avg_sentiment_score, last_negative_date, last_negative_category
FROM customer_insights
ORDER BY negative_call_count DESC, avg_sentiment_score ASC NULLS LAST, customer_id LIMIT 10
