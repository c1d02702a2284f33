SELECT surface, count(*) AS occurrences, count(DISTINCT sentence_id) AS sentences,
       min(sentence_id) AS example_id,
       (SELECT count(*) FROM word_checks WHERE word_checks.surface = tagged.surface) AS checks
FROM (SELECT DISTINCT * FROM tagged_morphemes) tagged
WHERE surface NOT IN (SELECT surface FROM lexicon)
GROUP BY surface
