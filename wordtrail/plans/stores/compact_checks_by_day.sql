SELECT coalesce(day::TEXT, 'unknown') AS day, count(*) AS checks, count(DISTINCT user_id) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{dated_checks}}
GROUP BY 1
