-- The four declared model tests with their failure counts.
WITH r AS (
  SELECT 'not_null' AS test_name, 'enriched_calls' AS model, 'call_id' AS column_name,
         (count(*) FILTER (WHERE call_id IS NULL))::BIGINT AS failures FROM enriched_calls
  UNION ALL
  SELECT 'not_null', 'customer_insights', 'customer_id',
         (count(*) FILTER (WHERE customer_id IS NULL))::BIGINT FROM customer_insights
  UNION ALL
  SELECT 'accepted_values', 'enriched_calls', 'call_category',
         (count(*) FILTER (WHERE call_category IS NOT NULL AND call_category NOT IN ('Order Status', 'Product Issue',
           'Return or Exchange', 'Billing or Refund', 'Shipping or Tracking', 'Loyalty or Rewards', 'Product Inquiry',
           'Cancellation', 'Feedback or Complaint', 'Website Issue')))::BIGINT FROM enriched_calls
  UNION ALL
  SELECT 'accepted_values', 'enriched_calls', 'overall_sentiment',
         (count(*) FILTER (WHERE overall_sentiment IS NOT NULL
                           AND overall_sentiment NOT IN ('positive', 'neutral', 'mixed', 'negative')))::BIGINT
  FROM enriched_calls)
SELECT test_name, model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
