WITH latest AS (
    SELECT * FROM {{gated_events}}
    WHERE outcome IN ('accepted', 'rejected') AND id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY id)
), texts AS (
    SELECT id AS owner, cleaned AS text FROM latest WHERE outcome = 'accepted'
)
SELECT id, cleaned AS text, url, if(outcome = 'rejected', title, NULL) AS title, ts,
       if(outcome = 'rejected', 'rejected', 'analyzed') AS status,
       if(outcome = 'rejected', 'no_japanese', NULL) AS reason,
       len(new_tokens)::INT AS token_count, new_tokens AS tokens
FROM latest LEFT JOIN {{token_lists}} ON owner = id
