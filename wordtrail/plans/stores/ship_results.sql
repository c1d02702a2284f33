WITH shipped AS (
    SELECT id, text, url, title, ts, status, reason, token_count, tokens
    FROM {{decoded}}
    WHERE source = 'result_log' AND id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY id)
)
SELECT * FROM shipped
UNION ALL BY NAME
SELECT * FROM sentence_results ANTI JOIN shipped USING (id)
