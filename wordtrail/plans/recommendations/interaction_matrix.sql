WITH pairs AS (
    SELECT user_id, lemma, count(*) AS checks,
           count(*) OVER (PARTITION BY user_id) AS words,
           count(*) OVER (PARTITION BY lemma) AS users
    FROM {{decoded}}
    WHERE source = 'check_log' AND user_id IS NOT NULL AND lemma IS NOT NULL
    GROUP BY user_id, lemma
)
SELECT user_id, lemma, checks,
       dense_rank() OVER (ORDER BY words DESC, user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY users DESC, lemma) - 1 AS lemma_index
FROM pairs
