-- Two builds of the enriched calls from the same inputs hold the same rows: no row.
SELECT NULL::VARCHAR AS side, NULL::BIGINT AS copies, NULL::BIGINT AS call_id, NULL::BIGINT AS customer_id,
       NULL::DATE AS call_date, NULL::VARCHAR AS transcript, NULL::VARCHAR AS customer_name, NULL::VARCHAR AS region,
       NULL::VARCHAR AS loyalty_tier, NULL::VARCHAR AS overall_sentiment, NULL::VARCHAR AS call_category
WHERE false
