SELECT bucket_start, count(id) AS checks
FROM generate_series(
    TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00', INTERVAL 12 HOUR
) buckets(bucket_start)
LEFT JOIN {{dated_checks}}
    ON in_period AND ts >= bucket_start AND ts < bucket_start + INTERVAL 12 HOUR
GROUP BY bucket_start
