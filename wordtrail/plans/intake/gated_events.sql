-- The feed's events, with their cleaned text and what intake makes of them.
SELECT *, trim(regexp_replace(text, '[\x00-\x20\x7F]+', ' ', 'g'), ' ') AS cleaned,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN event_type = 'word_check' THEN 'check'
            WHEN coalesce(cleaned, '') = '' THEN 'dropped'
            WHEN regexp_matches(cleaned, '[\x{3000}-\x{9FFF}]') THEN 'accepted'
            ELSE 'rejected' END AS outcome
FROM {{decoded}}
WHERE source = 'event_feed'
