WITH clicks AS {{logged_clicks}}
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(DISTINCT id) AS checks, count(DISTINCT lemma) AS words
FROM {{session_clicks}}
GROUP BY user_id, session_number
