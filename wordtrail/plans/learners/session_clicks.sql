-- The rows of clicks(user_id, ts, ...), each with the number of its session.
SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY ts))::INT AS session_number
FROM (
    SELECT *, if(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts)
                 <= 30 * 60 * 1000000, 0, 1) AS opens
    FROM clicks
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
