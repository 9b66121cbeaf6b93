-- One row per calling customer: profile, calls, rounded mean score, latest call,
-- trend, latest complaint and spend.
WITH e AS (
  SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                   WHEN 'negative' THEN -1 END AS s
  FROM enriched_calls WHERE customer_id IS NOT NULL),
roll AS (
  SELECT customer_id,
         first(customer_name ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS customer_name,
         first(region ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS region,
         first(loyalty_tier ORDER BY customer_name NULLS FIRST, region NULLS FIRST, loyalty_tier NULLS FIRST) AS loyalty_tier,
         count(*)::BIGINT AS total_calls,
         CASE WHEN count(s) > 0 THEN (sign(sum(s)) * ((200 * abs(sum(s)) + count(s)) // (2 * count(s))))::DECIMAL(38,0) / 100 END
           ::DECIMAL(4,2) AS avg_sentiment_score,
         (count(*) FILTER (WHERE overall_sentiment = 'negative'))::BIGINT AS negative_call_count
  FROM e GROUP BY customer_id),
latest AS (
  SELECT * FROM (SELECT customer_id, overall_sentiment, call_date, call_category, s,
                        row_number() OVER (PARTITION BY customer_id ORDER BY call_date DESC NULLS LAST,
                          call_id DESC NULLS LAST, overall_sentiment DESC NULLS LAST, call_category DESC NULLS LAST) AS rn
                 FROM e) WHERE rn = 1),
neg AS (
  SELECT * FROM (SELECT customer_id, call_date, call_category, transcript,
                        row_number() OVER (PARTITION BY customer_id ORDER BY call_date DESC NULLS LAST,
                          call_id DESC NULLS LAST, call_category DESC NULLS LAST, transcript DESC NULLS LAST) AS rn
                 FROM e WHERE overall_sentiment = 'negative') WHERE rn = 1),
spend AS (
  SELECT customer_id, count(*)::BIGINT AS total_transactions, sum(amount)::DECIMAL(21,2) AS total_spend,
         CASE WHEN count(amount) > 0 THEN (sign(sum(amount)) * ((2 * abs((sum(amount) * 100)::HUGEINT) + count(amount))
              // (2 * count(amount))))::DECIMAL(38,0) / 100 END::DECIMAL(11,2) AS avg_spend_per_txn,
         max(purchase_date) AS last_purchase_date
  FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.customer_id, r.customer_name, r.region, r.loyalty_tier, r.total_calls, r.avg_sentiment_score,
       l.overall_sentiment AS latest_call_sentiment, l.call_date AS latest_call_date,
       l.call_category AS latest_call_category,
       CASE WHEN l.s > r.avg_sentiment_score THEN 'TRENDING UP'
            WHEN l.s < r.avg_sentiment_score THEN 'TRENDING DOWN' ELSE 'STABLE' END AS sentiment_trend,
       r.negative_call_count, n.call_date AS last_negative_date, n.call_category AS last_negative_category,
       n.transcript AS last_negative_transcript, sp.total_transactions, sp.total_spend, sp.avg_spend_per_txn,
       sp.last_purchase_date
FROM roll r JOIN latest l USING (customer_id) LEFT JOIN neg n USING (customer_id)
LEFT JOIN spend sp USING (customer_id)
