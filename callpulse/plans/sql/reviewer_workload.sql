-- Reviews per reviewer and month, and how often they agree with other reviewers' of the same calls.
WITH r AS (SELECT call_id, reviewer_id, date_trunc('month', reviewed_at)::DATE AS month,
                  lower(trim(sentiment)) AS s, trim(category) AS c FROM call_labels),
     p AS (SELECT a.reviewer_id, a.month, count(a.s = b.s) AS sp, count_if(a.s = b.s) AS sa,
                  count(a.c = b.c) AS cp, count_if(a.c = b.c) AS ca
           FROM r a JOIN r b ON a.call_id = b.call_id AND a.reviewer_id <> b.reviewer_id GROUP BY ALL),
     g AS (SELECT reviewer_id, month, count(*) AS reviews FROM r GROUP BY ALL)
SELECT reviewer_id, month, reviews, coalesce(sp, 0)::BIGINT AS sentiment_pairs,
       (sa / nullif(sp, 0))::DOUBLE AS sentiment_agreement, coalesce(cp, 0)::BIGINT AS category_pairs,
       (ca / nullif(cp, 0))::DOUBLE AS category_agreement
FROM g LEFT JOIN p USING (reviewer_id, month)
