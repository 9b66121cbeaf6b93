-- Customer metrics by sentiment trend.
SELECT sentiment_trend, count(*)::BIGINT AS total_customers,
       CASE WHEN count(total_spend) > 0 THEN (sign(sum(total_spend)) * ((2 * abs((sum(total_spend) * 100)::HUGEINT)
            + count(total_spend)) // (2 * count(total_spend))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2) AS avg_total_spend,
       CASE WHEN count(total_transactions) > 0 THEN (sign(sum(total_transactions)) * ((200 * abs(sum(total_transactions))
            + count(total_transactions)) // (2 * count(total_transactions))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2)
         AS avg_transactions,
       sum(negative_call_count)::BIGINT AS total_negative_calls
FROM customer_insights GROUP BY sentiment_trend
