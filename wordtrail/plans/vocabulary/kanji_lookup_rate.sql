SELECT kanji, count(*) AS words, first(lemma ORDER BY sentences DESC, lemma) AS commonest_lemma,
       sum(sentences)::BIGINT AS sightings, sum(checked_sentences)::BIGINT AS lookups,
       lookups / sightings AS lookup_rate
FROM (
    SELECT DISTINCT *, unnest(regexp_extract_all(
        lemma, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]')) AS kanji
    FROM {{word_lookup_rate}}
)
GROUP BY kanji
