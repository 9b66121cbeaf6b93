-- Raw call rows, distinct calls and distinct callers per month.
SELECT date_trunc('month', call_date)::DATE AS month, count(*)::BIGINT AS call_rows,
       count(DISTINCT call_id)::BIGINT AS distinct_calls, count(DISTINCT customer_id)::BIGINT AS distinct_callers
FROM call_transcripts GROUP BY 1
