WITH pairs AS (
    SELECT list(DISTINCT day ORDER BY day) AS days
    FROM {{dated_checks}}
    WHERE in_period AND user_id IS NOT NULL AND lemma IS NOT NULL
    GROUP BY user_id, lemma
), spells AS (
    SELECT coalesce(days[2], DATE '2024-05-01') - days[1] AS duration, len(days) > 1 AS again
    FROM pairs
), gaps AS (
    SELECT gap::INT AS gap_days,
           (SELECT count(*) FROM spells WHERE duration >= gap) AS at_risk,
           (SELECT count(*) FROM spells WHERE duration = gap AND again) AS relookups
    FROM generate_series(1, 90) numbers(gap)
)
SELECT *,
       product(if(at_risk = 0, 1, 1 - relookups / at_risk)) OVER (ORDER BY gap_days) AS remembered
FROM gaps
