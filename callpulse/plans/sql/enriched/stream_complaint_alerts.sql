-- One alert per enriched row labelled negative.
SELECT call_id, customer_id, call_date, customer_name, loyalty_tier, call_category
FROM enriched_calls WHERE overall_sentiment = 'negative'
