SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'check') AS checks,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM {{gated_events}}
GROUP BY day
