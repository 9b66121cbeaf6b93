-- Purchases, exact spend, mean spend rounded half away from zero, last purchase per customer.
WITH s AS (
  SELECT customer_id, count(*) AS n_rows, sum(amount) AS total, count(amount) AS n,
         max(purchase_date) AS last_date
  FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, n_rows::BIGINT AS total_transactions, total::DECIMAL(21,2) AS total_spend,
       CASE WHEN n > 0 THEN (sign(total) * ((2 * abs((total * 100)::HUGEINT) + n) // (2 * n)))::DECIMAL(38,0) / 100 END
         ::DECIMAL(11,2) AS avg_spend_per_txn,
       last_date AS last_purchase_date
FROM s
