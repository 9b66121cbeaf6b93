-- Per reviewed label value: reviews of enriched calls and how many an enriched row matches.
WITH r AS (SELECT review_id, call_id, lower(trim(sentiment)) AS s, lower(trim(category)) AS c FROM call_labels),
     rl AS (SELECT call_id, 'sentiment' AS label_field, s AS label FROM r WHERE s IS NOT NULL
            UNION ALL SELECT call_id, 'category', c FROM r WHERE c IS NOT NULL),
     present AS (SELECT * FROM rl WHERE call_id IN (SELECT call_id FROM enriched_calls WHERE call_id IS NOT NULL)),
     el AS (SELECT DISTINCT call_id, 'sentiment' AS label_field, lower(trim(overall_sentiment)) AS label
            FROM enriched_calls WHERE overall_sentiment IS NOT NULL
            UNION
            SELECT DISTINCT call_id, 'category', lower(trim(call_category)) FROM enriched_calls WHERE call_category IS NOT NULL)
SELECT p.label_field, p.label, count(*)::BIGINT AS reviews, count(el.call_id)::BIGINT AS matching,
       count(el.call_id)::DOUBLE / count(*) AS accuracy
FROM present p LEFT JOIN el ON p.call_id = el.call_id AND p.label_field = el.label_field AND p.label = el.label
GROUP BY p.label_field, p.label
