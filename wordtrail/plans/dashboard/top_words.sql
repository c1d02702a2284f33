SELECT (row_number() OVER (ORDER BY count(*) DESC, lemma))::INT AS rank,
       lemma, count(*) AS checks
FROM {{dated_checks}}
WHERE in_period AND lemma IS NOT NULL
GROUP BY lemma
QUALIFY rank <= 50
