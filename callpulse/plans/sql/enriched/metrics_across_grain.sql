-- Call metrics and once-per-customer customer metrics by call category.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls),
cm AS (SELECT call_category, count(call_id)::BIGINT AS total_calls,
              CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
                ::DECIMAL(4,2) AS avg_sentiment
       FROM e GROUP BY call_category),
members AS (SELECT DISTINCT call_category, customer_id FROM e WHERE customer_id IS NOT NULL),
um AS (SELECT m.call_category, count(c.customer_id)::BIGINT AS total_customers,
              CASE WHEN count(total_spend) > 0 THEN (sign(sum(total_spend)) * ((2 * abs((sum(total_spend) * 100)::HUGEINT)
                   + count(total_spend)) // (2 * count(total_spend))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2) AS avg_total_spend,
              CASE WHEN count(total_transactions) > 0 THEN (sign(sum(total_transactions)) * ((200 * abs(sum(total_transactions))
                   + count(total_transactions)) // (2 * count(total_transactions))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2)
                AS avg_transactions,
              sum(negative_call_count)::BIGINT AS total_negative_calls
       FROM members m JOIN customer_insights c ON m.customer_id = c.customer_id GROUP BY m.call_category)
SELECT cm.call_category, cm.total_calls, cm.avg_sentiment, coalesce(um.total_customers, 0)::BIGINT AS total_customers,
       um.avg_total_spend, um.avg_transactions, um.total_negative_calls
FROM cm LEFT JOIN um ON cm.call_category IS NOT DISTINCT FROM um.call_category
