-- Each distinct call with the caller's latest purchase, up to that day, of the product the call names.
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
                FROM m) WHERE rn = 1),
     c AS (SELECT row_number() OVER () AS n, * FROM (
             SELECT DISTINCT call_id, customer_id, call_date, transcript FROM call_transcripts)),
     named AS (SELECT c.*, best.product_name,
                      regexp_extract_all(lower(best.product_name), '[\p{L}\p{N}'']+') AS nt
               FROM c LEFT JOIN best ON c.call_id IS NOT DISTINCT FROM best.call_id AND c.transcript = best.transcript),
     t AS (SELECT *, regexp_extract_all(lower(product_name), '[\p{L}\p{N}'']+') AS nt FROM transactions)
SELECT named.call_id, named.customer_id, named.call_date, named.product_name, t.transaction_id, t.purchase_date,
       (named.call_date - t.purchase_date)::BIGINT AS days_since_purchase
FROM named LEFT JOIN t ON t.customer_id = named.customer_id AND t.nt = named.nt AND t.purchase_date <= named.call_date
QUALIFY row_number() OVER (PARTITION BY named.n ORDER BY t.purchase_date DESC NULLS LAST,
                           t.transaction_id DESC NULLS LAST) = 1
