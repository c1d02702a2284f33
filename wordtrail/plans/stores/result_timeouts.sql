WITH firsts AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS day, epoch_us(arrived_at) // 1000 - ts AS wait
    FROM {{decoded}}
    WHERE source = 'result_log' AND id IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY id)
), days AS (
    SELECT day, count(*) AS results, count(*) FILTER (wait < 0) AS clock_errors,
           count(*) FILTER (wait > 30000) AS timed_out,
           list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM firsts
    WHERE wait IS NOT NULL
    GROUP BY day
)
SELECT day, results, clock_errors, timed_out,
       waits[(len(waits) + 1) // 2] AS median_ms, waits[(95 * len(waits) + 99) // 100] AS p95_ms
FROM days
