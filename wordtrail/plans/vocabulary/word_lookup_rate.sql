SELECT lemma, count(DISTINCT sentence_id) AS sentences,
       count(DISTINCT sentence_id) FILTER (id IS NOT NULL) AS checked_sentences,
       checked_sentences / sentences AS lookup_rate
FROM {{word_tokens}} LEFT JOIN word_checks USING (sentence_id, lemma)
GROUP BY lemma
