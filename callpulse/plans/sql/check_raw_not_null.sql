-- NULL primary keys per raw table.
SELECT 'customers' AS table_name, 'customer_id' AS column_name,
       (count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS null_rows,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM customers
UNION ALL
SELECT 'transactions', 'transaction_id', (count(*) FILTER (WHERE transaction_id IS NULL))::BIGINT,
       count(*) FILTER (WHERE transaction_id IS NULL) = 0
FROM transactions
UNION ALL
SELECT 'call_transcripts', 'call_id', (count(*) FILTER (WHERE call_id IS NULL))::BIGINT,
       count(*) FILTER (WHERE call_id IS NULL) = 0
FROM call_transcripts
