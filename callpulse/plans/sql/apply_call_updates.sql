-- The call table after its change feed: the latest change per call decides.
WITH u AS (SELECT DISTINCT * FROM call_updates WHERE call_id IS NOT NULL),
     latest AS (
       SELECT * FROM (
         SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM u)
       WHERE rn = 1)
SELECT call_id, customer_id, call_date, transcript FROM call_transcripts
WHERE call_id IS NULL OR call_id NOT IN (SELECT call_id FROM latest)
UNION ALL
SELECT call_id, customer_id, call_date, transcript FROM latest WHERE op IN ('insert', 'update')
