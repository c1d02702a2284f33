-- The stored checks with their UTC date and week, and whether they lie in the report's period.
SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day,
       date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week,
       ts BETWEEN TIMESTAMPTZ '2024-02-01 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00'
           AS in_period
FROM word_checks
