-- Customers no call references, with one profile row (first in name, region, tier
-- order, NULLs first) and their purchase count.
WITH p AS (
  SELECT customer_id,
         first(customer_name ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS customer_name,
         first(region ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS region,
         first(loyalty_tier ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS loyalty_tier
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, p.customer_name, p.region, p.loyalty_tier,
       (SELECT count(*) FROM transactions t WHERE t.customer_id = p.customer_id)::BIGINT AS total_transactions
FROM p WHERE p.customer_id NOT IN (SELECT customer_id FROM call_transcripts WHERE customer_id IS NOT NULL)
