-- The morphemes of texts(owner, text) by longest dictionary match, each with its place from 1.
WITH pieces AS (
    SELECT owner, place, substr(text, place, unnest(range(1, reach + 1))) AS surface
    FROM (
        SELECT owner, text, unnest(range(1, length(text) + 1)) AS place,
               (SELECT greatest(max(length(surface)), 1) FROM lexicon) AS reach
        FROM texts
    )
), longest AS MATERIALIZED (
    SELECT owner, place, surface, entry_id, lemma, kana, pos1, ctype, cform
    FROM pieces LEFT JOIN lexicon USING (surface)
    WHERE length(surface) = 1 OR (entry_id IS NOT NULL AND NOT contains(surface, ' '))
    QUALIFY row_number() OVER (
        PARTITION BY owner, place ORDER BY length(surface) DESC, word_cost, entry_id) = 1
), walks AS (
    SELECT owner, unnest(list_reduce(
        list([place, place + length(surface)] ORDER BY place),
        lambda reached, step: if(reached[-1] = step[1], list_append(reached, step[2]), reached)
    )) AS place
    FROM longest
    GROUP BY owner
)
SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY place) - 1)::INT AS morph_index,
       surface, entry_id, lemma, kana, pos1, ctype, cform, place
FROM walks JOIN longest USING (owner, place)
WHERE surface <> ' '
