WITH pairs AS (
    SELECT user_id, conjugation, count(*) AS checks,
           count(*) * sum(count(*)) OVER () AS observed,
           sum(count(*)) OVER (PARTITION BY user_id)
               * sum(count(*)) OVER (PARTITION BY conjugation) AS expected
    FROM word_checks
    WHERE user_id IS NOT NULL AND conjugation <> ''
    GROUP BY user_id, conjugation
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY observed / expected DESC, conjugation))::INT AS rank,
       conjugation, checks, observed / expected AS lift
FROM pairs
WHERE checks >= 3 AND observed > expected
QUALIFY rank <= 3
