WITH shown AS (
    SELECT ts AT TIME ZONE 'Europe/Berlin' AS local_time FROM {{dated_checks}} WHERE in_period
), hours AS (
    SELECT (number // 24 + 1)::INT AS weekday, (number % 24)::INT AS hour FROM range(168) t(number)
)
SELECT weekday, hour, count(local_time) AS checks
FROM hours LEFT JOIN shown ON isodow(local_time) = weekday AND hour(local_time) = hour
GROUP BY weekday, hour
