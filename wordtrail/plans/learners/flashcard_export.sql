WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, lemma) AS checks
    FROM word_checks
    WHERE user_id IS NOT NULL AND lemma <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, lemma ORDER BY ts DESC NULLS LAST, id DESC) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY checks DESC, lemma))::INT AS rank,
       lemma, checks, surface, reading, conjugation, latest.ts AS last_ts, text AS example
FROM latest LEFT JOIN sentence_results results ON results.id = sentence_id
QUALIFY rank <= 10
