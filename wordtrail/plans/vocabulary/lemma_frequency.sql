SELECT lemma, count(*) AS occurrences, count(DISTINCT sentence_id) AS sentences,
       row_number() OVER ranking AS rank,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS coverage
FROM {{word_tokens}}
GROUP BY lemma
WINDOW ranking AS (ORDER BY count(*) DESC, lemma)
