WITH judged AS (
    SELECT day, log_offset, list_contains(words, lemma) AS hit
    FROM {{dated_checks}} checks
    LEFT JOIN {{published_words}} lists ON lists.user_id = checks.user_id AND logged_at <= ts
    WHERE checks.user_id IS NOT NULL AND lemma IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1
)
SELECT day, count(*) AS checks, count(log_offset) AS with_list, count(*) FILTER (hit) AS hits,
       hits / nullif(with_list, 0) AS hit_rate
FROM judged
GROUP BY day
