-- Exact number of complaint texts containing each term of 4+ characters, without
-- terms found in more than half of all call texts; the 50 most frequent.
WITH allp AS (SELECT DISTINCT call_id, transcript FROM call_transcripts),
neg AS (SELECT DISTINCT call_id, transcript FROM enriched_calls WHERE overall_sentiment = 'negative'),
all_terms AS (SELECT DISTINCT call_id, transcript, unnest(regexp_extract_all(lower(transcript), '[\p{L}\p{N}'']+')) AS term FROM allp),
neg_terms AS (SELECT DISTINCT call_id, transcript, unnest(regexp_extract_all(lower(transcript), '[\p{L}\p{N}'']+')) AS term FROM neg),
common AS (SELECT term FROM all_terms WHERE length(term) >= 4 GROUP BY term HAVING count(*) * 2 > (SELECT count(*) FROM allp))
SELECT term, count(*)::BIGINT AS approx_calls FROM neg_terms
WHERE length(term) >= 4 AND term NOT IN (SELECT term FROM common)
GROUP BY term ORDER BY approx_calls DESC, term LIMIT 50
