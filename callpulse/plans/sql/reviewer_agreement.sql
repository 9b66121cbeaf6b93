-- Agreement between different reviewers of the same call, per label field.
WITH r AS (SELECT review_id, call_id, reviewer_id, lower(trim(sentiment)) AS s, trim(category) AS c FROM call_labels),
     p AS (SELECT a.s AS s1, b.s AS s2, a.c AS c1, b.c AS c2
           FROM r a JOIN r b ON a.call_id = b.call_id AND a.review_id < b.review_id AND a.reviewer_id <> b.reviewer_id)
SELECT 'sentiment' AS label_field,
       (count(*) FILTER (WHERE s1 IS NOT NULL AND s2 IS NOT NULL))::BIGINT AS review_pairs,
       (count(*) FILTER (WHERE s1 = s2))::BIGINT AS agreeing_pairs,
       CASE WHEN count(*) FILTER (WHERE s1 IS NOT NULL AND s2 IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE s1 = s2))::DOUBLE / count(*) FILTER (WHERE s1 IS NOT NULL AND s2 IS NOT NULL)
       END AS agreement
FROM p
UNION ALL
SELECT 'category',
       (count(*) FILTER (WHERE c1 IS NOT NULL AND c2 IS NOT NULL))::BIGINT,
       (count(*) FILTER (WHERE c1 = c2))::BIGINT,
       CASE WHEN count(*) FILTER (WHERE c1 IS NOT NULL AND c2 IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE c1 = c2))::DOUBLE / count(*) FILTER (WHERE c1 IS NOT NULL AND c2 IS NOT NULL)
       END
FROM p
