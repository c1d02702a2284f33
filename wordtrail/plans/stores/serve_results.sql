SELECT request_id, lookup_id AS sentence_id, id IS NOT NULL AS found,
       CASE WHEN id IS NULL THEN 'timeout'
            WHEN status = 'rejected' AND reason = 'no_japanese' THEN 'no_japanese'
            WHEN status = 'rejected' THEN 'rejected'
            WHEN coalesce(len(tokens), 0) = 0 THEN 'no_tokens'
            ELSE 'tokens' END AS outcome,
       text, token_count
FROM panel_requests LEFT JOIN sentence_results ON id = lookup_id
WHERE kind = 'result'
