-- Each user's last message in the recommendation log.
SELECT user_id, recs, position AS log_offset
FROM {{decoded}}
WHERE source = 'rec_log' AND user_id IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY user_id)
