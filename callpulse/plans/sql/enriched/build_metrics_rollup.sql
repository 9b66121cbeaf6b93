-- Call metrics for all sets of five dimensions; grouped_by names the set.
WITH e AS (SELECT *, date_trunc('month', call_date)::DATE AS month,
                  CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                         WHEN 'negative' THEN -1 END AS s FROM enriched_calls)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(call_category) = 0 THEN 'call_category' END,
                 CASE WHEN grouping(overall_sentiment) = 0 THEN 'overall_sentiment' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(loyalty_tier) = 0 THEN 'loyalty_tier' END) AS grouped_by,
       month, call_category, overall_sentiment, region, loyalty_tier,
       count(call_id)::BIGINT AS total_calls, count(s)::BIGINT AS scored_calls, coalesce(sum(s), 0)::BIGINT AS score_sum,
       CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
         ::DECIMAL(4,2) AS avg_sentiment,
       (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_call_count,
       (count(*) FILTER (WHERE overall_sentiment = 'positive'))::BIGINT AS positive_call_count
FROM e GROUP BY CUBE (month, call_category, overall_sentiment, region, loyalty_tier)
