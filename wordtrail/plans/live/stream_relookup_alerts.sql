WITH firsts AS (
    SELECT * FROM {{decoded}}
    WHERE source = 'check_log' AND id IS NOT NULL AND user_id IS NOT NULL AND lemma IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY user_id, lemma, id)
)
SELECT user_id, lemma, position AS log_offset, id AS check_id, ts,
       min(position) OVER (PARTITION BY user_id, lemma) AS first_offset
FROM firsts
QUALIFY row_number() OVER (PARTITION BY user_id, lemma ORDER BY position) = 3
