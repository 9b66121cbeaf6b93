-- The catalog product each distinct call text names: earliest occurrence, then
-- most tokens, then smallest product id.
WITH p AS (SELECT DISTINCT call_id, transcript FROM call_transcripts),
     pt AS (SELECT call_id, transcript, regexp_extract_all(lower(transcript), '[\p{L}\p{N}'']+') AS toks
            FROM p WHERE transcript IS NOT NULL),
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
SELECT p.call_id, p.transcript, best.product_name, best.product_category
FROM p LEFT JOIN best ON p.call_id IS NOT DISTINCT FROM best.call_id AND p.transcript = best.transcript
