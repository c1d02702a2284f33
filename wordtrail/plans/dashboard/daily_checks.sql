SELECT local_day::DATE AS day, count(id) AS checks, (sum(count(id)) OVER ())::BIGINT AS total_checks
FROM generate_series(DATE '2024-02-01', DATE '2024-05-01', INTERVAL 1 DAY) days(local_day)
LEFT JOIN {{dated_checks}} ON in_period AND (ts AT TIME ZONE 'Europe/Berlin')::DATE = local_day
GROUP BY local_day
