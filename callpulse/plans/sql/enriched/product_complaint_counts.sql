-- Calls, complaints, praise and rounded mean sentiment per product named in the
-- call text (earliest occurrence, then most tokens, then smallest product id).
WITH e AS (SELECT *, CASE overall_sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
                                            WHEN 'negative' THEN -1 END AS s FROM enriched_calls),
     pt AS (SELECT DISTINCT call_id, transcript, regexp_extract_all(lower(transcript), '[\p{L}\p{N}'']+') AS toks
            FROM e WHERE transcript IS NOT NULL),
     cat AS (SELECT product_id, product_name, product_category,
                    regexp_extract_all(lower(product_name), '[\p{L}\p{N}'']+') AS nt FROM products),
     pos AS (SELECT call_id, transcript, toks, generate_subscripts(toks, 1) AS i FROM pt),
     m AS (SELECT pos.call_id, pos.transcript, pos.i, cat.product_id, cat.product_name, cat.product_category,
                  len(cat.nt) AS nlen
           FROM pos JOIN cat ON len(cat.nt) > 0 AND pos.toks[pos.i] = cat.nt[1]
                            AND pos.toks[pos.i : pos.i + len(cat.nt) - 1] = cat.nt),
     best AS (SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY call_id, transcript ORDER BY i, nlen DESC, product_id) AS rn
                FROM m) WHERE rn = 1)
SELECT b.product_name, b.product_category, count(*)::BIGINT AS total_calls,
       (count(*) FILTER (WHERE e.overall_sentiment = 'negative'))::BIGINT AS negative_call_count,
       (count(*) FILTER (WHERE e.overall_sentiment = 'positive'))::BIGINT AS positive_call_count,
       CASE WHEN count(e.s) > 0 THEN (sign(sum(e.s)) * ((200 * abs(sum(e.s)) + count(e.s)) // (2 * count(e.s))))::DECIMAL(38,0) / 100 END
         ::DECIMAL(4,2) AS avg_sentiment
FROM e JOIN best b ON e.call_id IS NOT DISTINCT FROM b.call_id AND e.transcript = b.transcript
GROUP BY b.product_name, b.product_category
