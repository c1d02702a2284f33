WITH daily AS (
    SELECT user_id, lemma, day, count(*) AS checks,
           (day - lag(day) OVER (PARTITION BY user_id, lemma ORDER BY day))::INT AS gap
    FROM {{dated_checks}}
    WHERE user_id IS NOT NULL AND lemma IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, lemma, day
)
SELECT user_id, lemma, sum(checks)::BIGINT AS checks, count(*)::INT AS days,
       min(day) AS first_day, max(day) AS last_day,
       max(gap) AS longest_gap_days, arg_max(gap, day) AS last_gap_days
FROM daily
GROUP BY user_id, lemma
HAVING count(*) > 1
