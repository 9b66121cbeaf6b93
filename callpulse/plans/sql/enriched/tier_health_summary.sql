-- Customer health per tier as stored.
SELECT loyalty_tier, count(*)::BIGINT AS total_customers,
       CASE WHEN count(total_spend) > 0 THEN (sign(sum(total_spend)) * ((2 * abs((sum(total_spend) * 100)::HUGEINT)
            + count(total_spend)) // (2 * count(total_spend))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2) AS avg_total_spend,
       CASE WHEN count(total_transactions) > 0 THEN (sign(sum(total_transactions)) * ((200 * abs(sum(total_transactions))
            + count(total_transactions)) // (2 * count(total_transactions))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2)
         AS avg_transactions,
       sum(negative_call_count)::BIGINT AS total_negative_calls,
       (count(*) FILTER (WHERE sentiment_trend = 'TRENDING DOWN'))::BIGINT AS trending_down,
       CASE WHEN count(avg_sentiment_score) > 0 THEN (sign(sum(avg_sentiment_score)) * ((2 * abs((sum(avg_sentiment_score) * 100)::HUGEINT)
            + count(avg_sentiment_score)) // (2 * count(avg_sentiment_score))))::DECIMAL(38,0) / 100 END::DECIMAL(4,2)
         AS avg_customer_sentiment
FROM customer_insights GROUP BY loyalty_tier
