WITH texts AS (SELECT position AS owner, * FROM {{decoded}} WHERE source = 'sentence_log')
SELECT owner AS log_offset, id, text, url, ts, 'analyzed' AS status,
       len(new_tokens)::INT AS token_count, new_tokens AS tokens
FROM texts JOIN {{token_lists}} USING (owner)
