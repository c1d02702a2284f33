SELECT sentence_id, count(*)::INT AS words, sum(lookup_rate) AS expected_lookups,
       avg(lookup_rate) AS difficulty,
       first(lemma ORDER BY lookup_rate DESC, lemma) AS hardest_lemma
FROM (SELECT DISTINCT sentence_id, lemma FROM {{word_tokens}})
JOIN {{word_lookup_rate}} USING (lemma)
GROUP BY sentence_id
