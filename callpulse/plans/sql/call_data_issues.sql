-- Raw call rows that will enrich badly, per call and issue.
WITH v AS (SELECT call_id, customer_id, call_date, transcript, count(*) AS copies
           FROM call_transcripts GROUP BY ALL),
     known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     flagged AS (
       SELECT v.*, k.customer_id IS NOT NULL AS is_known FROM v LEFT JOIN known k ON v.customer_id = k.customer_id),
     issues AS (
       SELECT call_id, 'null_customer' AS issue, copies AS n FROM flagged WHERE customer_id IS NULL
       UNION ALL SELECT call_id, 'unknown_customer', copies FROM flagged WHERE customer_id IS NOT NULL AND NOT is_known
       UNION ALL SELECT call_id, 'null_date', copies FROM flagged WHERE call_date IS NULL
       UNION ALL SELECT call_id, 'null_transcript', copies FROM flagged WHERE transcript IS NULL
       UNION ALL SELECT call_id, 'blank_transcript', copies FROM flagged
                 WHERE transcript IS NOT NULL AND regexp_matches(transcript, '^[\t\n\x0B\f\r\x{85}\p{Z}]*$')
       UNION ALL SELECT call_id, 'repeated_row', copies - 1 FROM flagged WHERE copies > 1)
SELECT call_id, issue, sum(n)::BIGINT AS row_count FROM issues WHERE call_id IS NOT NULL GROUP BY call_id, issue
UNION ALL
SELECT NULL::BIGINT, 'null_call_id', count(*)::BIGINT FROM call_transcripts WHERE call_id IS NULL
HAVING count(*) > 0
