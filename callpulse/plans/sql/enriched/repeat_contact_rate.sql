-- Per category, the calls followed within 30 days by another call of the customer about it.
WITH c AS (SELECT DISTINCT call_id, customer_id, call_date, transcript, call_category FROM labelled_calls
           WHERE call_id IS NOT NULL AND customer_id IS NOT NULL AND call_date IS NOT NULL AND call_category IS NOT NULL),
     r AS (SELECT call_category, EXISTS (
             SELECT 1 FROM c d WHERE d.customer_id = c.customer_id AND d.call_category = c.call_category
                                 AND d.call_id <> c.call_id AND d.call_date <= c.call_date + 30
                                 AND (d.call_date > c.call_date OR d.call_date = c.call_date AND d.call_id > c.call_id)) AS again
           FROM c)
SELECT call_category, count(*)::BIGINT AS total_calls, count_if(again)::BIGINT AS repeated_calls,
       count_if(again) / count(*) AS repeat_rate
FROM r GROUP BY call_category
