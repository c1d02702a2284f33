WITH lists AS {{current_lists}}
SELECT user_id, generate_subscripts(recs, 1)::INT AS entry_index,
       unnest(recs, recursive := true), log_offset
FROM lists
UNION ALL
SELECT user_id, 0, NULL, NULL, log_offset FROM lists WHERE coalesce(len(recs), 0) = 0
