-- All eight metrics, each at its own grain.
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls),
ce AS (SELECT count(call_id)::BIGINT AS total_calls,
              CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
                ::DECIMAL(4,2) AS avg_sentiment,
              (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_call_count,
              (count(*) FILTER (WHERE overall_sentiment = 'positive'))::BIGINT AS positive_call_count FROM e),
cc AS (SELECT count(customer_id)::BIGINT AS total_customers,
              CASE WHEN count(total_spend) > 0 THEN (sign(sum(total_spend)) * ((2 * abs((sum(total_spend) * 100)::HUGEINT)
                   + count(total_spend)) // (2 * count(total_spend))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2) AS avg_total_spend,
              CASE WHEN count(total_transactions) > 0 THEN (sign(sum(total_transactions)) * ((200 * abs(sum(total_transactions))
                   + count(total_transactions)) // (2 * count(total_transactions))))::DECIMAL(38,0) / 100 END::DECIMAL(21,2)
                AS avg_transactions,
              sum(negative_call_count)::BIGINT AS total_negative_calls FROM customer_insights)
SELECT * FROM ce, cc
