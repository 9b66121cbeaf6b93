-- Row counts and key health of the three raw tables.
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT customer_id)::BIGINT AS distinct_keys,
       (count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS null_keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT AS repeated_rows
FROM customers
UNION ALL
SELECT 'transactions', count(*)::BIGINT, count(DISTINCT transaction_id)::BIGINT,
       (count(*) FILTER (WHERE transaction_id IS NULL))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)))::BIGINT
FROM transactions
UNION ALL
SELECT 'call_transcripts', count(*)::BIGINT, count(DISTINCT call_id)::BIGINT,
       (count(*) FILTER (WHERE call_id IS NULL))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_transcripts)))::BIGINT
FROM call_transcripts
