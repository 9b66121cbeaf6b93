-- Per month and label field: calls per label and their share of the month's calls.
WITH d AS (SELECT date_trunc('month', call_date)::DATE AS month, overall_sentiment, call_category
           FROM enriched_calls WHERE call_date IS NOT NULL),
     s AS (SELECT month, 'sentiment' AS label_field, overall_sentiment AS label FROM d
           UNION ALL SELECT month, 'category', call_category FROM d),
     c AS (SELECT month, label_field, label, count(*)::BIGINT AS calls FROM s GROUP BY ALL)
SELECT month, label_field, label, calls, calls::DOUBLE / sum(calls) OVER (PARTITION BY month, label_field) AS share
FROM c
