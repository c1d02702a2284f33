WITH versions AS (
    SELECT 'sentence_results' AS store, id AS record_key, NULL::BIGINT AS position
    FROM sentence_results
    UNION ALL
    SELECT 'word_checks', id, NULL FROM word_checks
    UNION ALL
    SELECT store, if(source = 'rec_log', user_id, id), position
    FROM {{decoded}}
    JOIN (VALUES
        ('result_log', 'sentence_results'), ('check_log', 'word_checks'),
        ('rec_log', 'recommendations')
    ) stores(source, store) USING (source)
)
SELECT store, record_key, max(position) AS log_offset, count(*) - 1 AS removed
FROM versions
WHERE record_key IS NOT NULL
GROUP BY store, record_key
