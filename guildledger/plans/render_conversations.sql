-- Each context window as speaker-colon-text lines joined by newline and separator.
SELECT trigger_id,
       string_agg(CASE WHEN text IS NULL THEN "user" || ':' ELSE "user" || ': ' || text END,
                  chr(10) || '<|endoftext|>' ORDER BY pos) AS transcript,
       CAST(count(*) AS INTEGER) AS messages
FROM @context_windows@
GROUP BY trigger_id
