WITH active AS (
    SELECT DISTINCT user_id, week FROM {{dated_checks}} WHERE user_id IS NOT NULL AND ts IS NOT NULL
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
