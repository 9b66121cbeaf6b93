-- Labels outside their accepted sets (a correct labelling gives no rows).
SELECT 'call_category' AS column_name, call_category AS bad_value, count(*)::BIGINT AS row_count
FROM enriched_calls
WHERE call_category IS NOT NULL AND call_category NOT IN ('Order Status', 'Product Issue', 'Return or Exchange',
  'Billing or Refund', 'Shipping or Tracking', 'Loyalty or Rewards', 'Product Inquiry', 'Cancellation',
  'Feedback or Complaint', 'Website Issue')
GROUP BY call_category
UNION ALL
SELECT 'overall_sentiment', overall_sentiment, count(*)::BIGINT FROM enriched_calls
WHERE overall_sentiment IS NOT NULL AND overall_sentiment NOT IN ('positive', 'neutral', 'mixed', 'negative')
GROUP BY overall_sentiment
