-- Purchases paired with every customer row of their id, per tier and month.
SELECT date_trunc('month', t.purchase_date)::DATE AS month, c.loyalty_tier,
       count(*)::BIGINT AS transactions, sum(t.amount)::DECIMAL(20,2) AS total_spend,
       count(DISTINCT t.customer_id)::BIGINT AS buyers
FROM transactions t LEFT JOIN customers c ON t.customer_id = c.customer_id
WHERE t.purchase_date IS NOT NULL
GROUP BY 1, 2
