SELECT * FROM (
    SELECT checks.id, sentence_id,
           CASE WHEN results.id IS NULL THEN 'no_sentence'
                WHEN status = 'rejected' OR coalesce(len(tokens), 0) = 0 THEN 'not_analyzed'
                WHEN len(list_filter(tokens, lambda token: token.surface = checks.surface)) = 0
                    THEN 'no_token'
                WHEN epoch_us(checks.ts) < results.ts::HUGEINT * 1000 THEN 'before_sentence'
           END AS problem
    FROM word_checks checks LEFT JOIN sentence_results results ON results.id = sentence_id
)
WHERE problem IS NOT NULL
