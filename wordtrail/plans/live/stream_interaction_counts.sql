SELECT user_id, lemma, count(*) AS checks
FROM {{ship_checks}}
WHERE user_id IS NOT NULL AND lemma IS NOT NULL
GROUP BY user_id, lemma
