SELECT 'word_checks' AS table_name, count(*) AS row_count, min(id) AS sample_key FROM word_checks
UNION ALL
SELECT 'sentence_results', count(*), min(id) FROM sentence_results
UNION ALL
SELECT 'recommendations', count(*), min(user_id) FROM {{current_lists}}
