-- Per-customer purchase count, spend and last purchase date.
SELECT customer_id, count(*)::BIGINT AS total_transactions, sum(amount)::DECIMAL(20,2) AS total_spend,
       max(purchase_date) AS last_purchase_date
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
