WITH texts AS (
    SELECT id AS owner, text, tokens FROM sentence_results WHERE status = 'analyzed'
), listed AS (
    SELECT owner, 'old' AS side, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM texts
    UNION ALL
    SELECT owner, 'new', generate_subscripts(new_tokens, 1), unnest(new_tokens) FROM {{token_lists}}
), starts AS MATERIALIZED (
    SELECT owner AS sentence_id, side, token, token.surface AS surface,
           sum(length(token.surface)) OVER (PARTITION BY owner, side ORDER BY place)
               - length(token.surface) AS start
    FROM listed
), clicked AS (
    SELECT sentence_id, surface, min(start) AS start FROM starts WHERE side = 'old' GROUP BY ALL
), compared AS (
    SELECT id, clicked.start, token IS NOT NULL AS matched,
           [lemma, reading, pos, pos_en, cform, conjugation] AS was,
           if(matched, [token.lemma, token.reading, token.pos, token.pos_en, token.cform,
                        token.conjugation], was) AS now
    FROM word_checks
    LEFT JOIN clicked USING (sentence_id, surface)
    LEFT JOIN (FROM starts WHERE side = 'new') USING (sentence_id, surface, start)
)
SELECT id,
       CASE WHEN start IS NULL THEN 'unlinked' WHEN NOT matched THEN 'resplit'
            WHEN was IS NOT DISTINCT FROM now THEN 'same' ELSE 'changed' END AS state,
       was[1] AS old_lemma, now[1] AS lemma, now[2] AS reading, now[3] AS pos, now[4] AS pos_en,
       now[5] AS cform, now[6] AS conjugation
FROM compared
