-- Each distinct call with the customer's purchases and spend 1 to 90 days before and after it.
WITH c AS (SELECT row_number() OVER () AS n, * FROM (
             SELECT DISTINCT call_id, customer_id, call_date, transcript, overall_sentiment, call_category
             FROM labelled_calls WHERE customer_id IS NOT NULL AND call_date IS NOT NULL)),
     j AS (SELECT c.n, t.amount, (t.purchase_date - c.call_date) AS days
           FROM c JOIN transactions t ON t.customer_id = c.customer_id AND abs(t.purchase_date - c.call_date) BETWEEN 1 AND 90),
     g AS (SELECT n, count_if(days < 0) AS pb, sum(amount) FILTER (days < 0) AS sb,
                  count_if(days > 0) AS pa, sum(amount) FILTER (days > 0) AS sa FROM j GROUP BY n)
SELECT call_id, customer_id, call_date, overall_sentiment, call_category,
       coalesce(pb, 0)::BIGINT AS purchases_before, coalesce(sb, 0)::DECIMAL(20,2) AS spend_before,
       coalesce(pa, 0)::BIGINT AS purchases_after, coalesce(sa, 0)::DECIMAL(20,2) AS spend_after,
       coalesce(call_date + 90 <= (SELECT max(purchase_date) FROM transactions), false) AS after_complete
FROM c LEFT JOIN g USING (n)
