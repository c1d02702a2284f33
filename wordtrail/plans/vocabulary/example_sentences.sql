SELECT lemma, (row_number() OVER (PARTITION BY lemma ORDER BY length(text), text))::INT AS rank,
       min(id) AS sentence_id, text
FROM {{stored_tokens}} JOIN sentence_results ON id = sentence_id
WHERE text IS NOT NULL AND len(tokens) >= 5
  AND lemma IN (SELECT lemma FROM word_checks WHERE lemma <> '')
GROUP BY lemma, text
QUALIFY rank <= 3
