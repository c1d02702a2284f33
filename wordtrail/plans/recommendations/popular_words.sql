SELECT (row_number() OVER (ORDER BY count(*) DESC, lemma))::INT AS rank, lemma, count(*) AS score
FROM word_checks
WHERE lemma IS NOT NULL
GROUP BY lemma
QUALIFY rank <= 10
