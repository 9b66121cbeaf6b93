-- Customers whose latest call was a complaint.
SELECT customer_id, customer_name, loyalty_tier, latest_call_date, latest_call_category, negative_call_count,
       last_negative_transcript, total_spend
FROM customer_insights WHERE latest_call_sentiment = 'negative'
