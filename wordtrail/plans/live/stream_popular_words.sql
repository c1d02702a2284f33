SELECT (row_number() OVER (ORDER BY count(DISTINCT id) DESC, lemma))::INT AS rank,
       lemma, count(DISTINCT id) AS score
FROM {{decoded}}
WHERE source = 'check_log' AND id IS NOT NULL AND lemma IS NOT NULL
GROUP BY lemma
QUALIFY rank <= 10
