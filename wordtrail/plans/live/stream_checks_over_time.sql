SELECT time_bucket(INTERVAL 12 HOUR, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_start,
       count(DISTINCT id) AS checks, count(DISTINCT user_id) AS users
FROM {{logged_clicks}}
GROUP BY bucket_start
