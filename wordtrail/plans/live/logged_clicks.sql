-- The check log's messages that have an id and lie in the report's period.
SELECT id, user_id, lemma, make_timestamptz(ts * 1000) AS ts
FROM {{decoded}}
WHERE source = 'check_log' AND id IS NOT NULL
  AND ts BETWEEN epoch_ms(TIMESTAMP '2024-02-01') AND epoch_ms(TIMESTAMP '2024-05-01')
