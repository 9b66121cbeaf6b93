-- Repeated primary keys, and customer ids referenced but never defined.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'duplicate' AS kind,
       customer_id AS key_value, count(*)::BIGINT AS row_count
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', 'transaction_id', 'duplicate', transaction_id, count(*)::BIGINT
FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'call_transcripts', 'call_id', 'duplicate', call_id, count(*)::BIGINT
FROM call_transcripts WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', 'customer_id', 'orphan', customer_id, count(*)::BIGINT
FROM transactions
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'call_transcripts', 'customer_id', 'orphan', customer_id, count(*)::BIGINT
FROM call_transcripts
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
