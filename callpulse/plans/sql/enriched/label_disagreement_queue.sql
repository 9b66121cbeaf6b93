-- Reviews that disagree with the labels of an enriched row of the call (the first
-- in (sentiment, category) order, NULLs first).
WITH r AS (SELECT review_id, call_id, lower(trim(sentiment)) AS s, lower(trim(category)) AS c FROM call_labels),
     el AS (SELECT call_id, lower(trim(overall_sentiment)) AS es, lower(trim(call_category)) AS ec
            FROM enriched_calls WHERE call_id IS NOT NULL),
     e AS (SELECT call_id, first(es ORDER BY es NULLS FIRST, ec NULLS FIRST) AS es,
                  first(ec ORDER BY es NULLS FIRST, ec NULLS FIRST) AS ec FROM el GROUP BY call_id),
     j AS (SELECT r.review_id, r.call_id, r.s, r.c, e.es, e.ec,
                  r.s IS NOT NULL AND (e.es IS NULL OR r.s <> e.es) AS sb,
                  r.c IS NOT NULL AND (e.ec IS NULL OR r.c <> e.ec) AS cb
           FROM r JOIN e ON r.call_id = e.call_id)
SELECT review_id, call_id, CASE WHEN sb AND cb THEN 'both' WHEN sb THEN 'sentiment' ELSE 'category' END AS mismatch,
       s AS review_sentiment, es AS enriched_sentiment, c AS review_category, ec AS enriched_category
FROM j WHERE sb OR cb
