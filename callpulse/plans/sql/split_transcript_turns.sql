-- Speaker turns of each distinct call text: non-blank lines numbered from 1; a prefix
-- is one to three words before the first colon. White space is Unicode white space.
WITH p AS (SELECT DISTINCT call_id, transcript FROM call_transcripts WHERE transcript IS NOT NULL),
     l AS (SELECT call_id,
                  list_filter(regexp_split_to_array(transcript, '\r\n|\n|\r'),
                              lambda x: NOT regexp_full_match(x, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) AS lines
           FROM p),
     e AS (SELECT call_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS turn FROM l),
     s AS (SELECT call_id, turn, line,
                  regexp_replace(split_part(line, ':', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS before,
                  regexp_replace(substr(line, strpos(line, ':') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS after,
                  regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS whole
           FROM e),
     f AS (SELECT *, strpos(line, ':') > 0
                     AND regexp_full_match(before, '[^\t\n\x0B\f\r\x{85}\p{Z}]+(?:[\t\n\x0B\f\r\x{85}\p{Z}]+[^\t\n\x0B\f\r\x{85}\p{Z}]+){0,2}') AS has_prefix
           FROM s)
SELECT call_id, turn::BIGINT AS turn,
       CASE WHEN NOT has_prefix THEN NULL
            WHEN lower(before) IN ('agent', 'rep') THEN 'agent'
            WHEN lower(before) IN ('customer', 'caller') THEN 'customer' ELSE 'other' END AS speaker,
       CASE WHEN has_prefix THEN after ELSE whole END AS text
FROM f
