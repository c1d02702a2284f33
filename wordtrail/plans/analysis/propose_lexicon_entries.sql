WITH morphemes AS (
    SELECT DISTINCT sentence_id, morph_index, surface,
           coalesce(nullif(lemma, ''), '*') AS lemma, coalesce(nullif(kana, ''), '*') AS kana,
           coalesce(nullif(pos1, ''), '*') AS pos1, coalesce(nullif(ctype, ''), '*') AS ctype,
           coalesce(nullif(cform, ''), '*') AS cform
    FROM tagged_morphemes
), missing AS (
    SELECT surface, lemma, kana, pos1, ctype, cform,
           sum(count(*)) OVER (PARTITION BY surface) AS occurrences
    FROM morphemes ANTI JOIN lexicon USING (surface)
    WHERE surface <> '' AND NOT contains(surface, ' ')
    GROUP BY surface, lemma, kana, pos1, ctype, cform
    QUALIFY row_number() OVER (
        PARTITION BY surface ORDER BY count(*) DESC, lemma, kana, pos1, ctype, cform) = 1
)
SELECT (SELECT coalesce(max(entry_id), -1) FROM lexicon) + row_number() OVER (ORDER BY surface)
           AS entry_id,
       surface, lemma, kana, pos1, ctype, cform,
       least(floor(700 * ln((SELECT count(*) FROM morphemes) / occurrences)), 10000)::INT
           AS word_cost
FROM missing
