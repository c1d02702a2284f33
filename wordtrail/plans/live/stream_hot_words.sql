SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, lemma))::INT AS rank,
       lemma, count(*) AS checks
FROM (SELECT day - unnest(range(7))::INT AS window_start, lemma FROM {{dated_checks}})
WHERE lemma IS NOT NULL AND window_start IS NOT NULL
GROUP BY window_start, lemma
QUALIFY rank <= 5
