SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS requests,
       count(*) FILTER (had_list) AS personal, 1 - personal / requests AS fallback_rate
FROM (
    SELECT *, EXISTS (
        FROM {{published_words}} WHERE user_id = lookup_id AND logged_at <= requested_at
    ) AS had_list
    FROM panel_requests
    WHERE kind = 'recs'
)
GROUP BY day
