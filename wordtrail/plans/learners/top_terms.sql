-- Each user's ten commonest words and conjugations in clicks(user_id, lemma, conjugation).
SELECT user_id, kind,
       (row_number() OVER (PARTITION BY user_id, kind ORDER BY count(*) DESC, term))::INT AS rank,
       term, count(*) AS checks
FROM (
    SELECT user_id, 'word' AS kind, lemma AS term FROM clicks
    UNION ALL
    SELECT user_id, 'conjugation', conjugation FROM clicks
)
WHERE user_id IS NOT NULL AND term IS NOT NULL
GROUP BY user_id, kind, term
QUALIFY rank <= 10
