WITH texts AS (SELECT position AS owner, text FROM {{decoded}} WHERE source = 'sentence_log')
SELECT * EXCLUDE (place) RENAME (owner AS log_offset) FROM {{longest_matches}}
