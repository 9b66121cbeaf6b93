-- Customers with fewer than 10 purchases or fewer than 2 calls.
WITH ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     counted AS (
       SELECT i.customer_id,
              (SELECT count(*) FROM transactions t WHERE t.customer_id = i.customer_id)::BIGINT AS transactions,
              (SELECT count(*) FROM call_transcripts c WHERE c.customer_id = i.customer_id)::BIGINT AS calls
       FROM ids i)
SELECT customer_id, transactions, calls,
       CASE WHEN transactions < 10 AND calls < 2 THEN 'both'
            WHEN transactions < 10 THEN 'transactions' ELSE 'calls' END AS failed_rule
FROM counted WHERE transactions < 10 OR calls < 2
