-- One row per token of the result table.
SELECT id AS sentence_id, status, url, generate_subscripts(tokens, 1) - 1 AS token_index,
       unnest(tokens, recursive := true)
FROM sentence_results
