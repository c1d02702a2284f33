-- The token list of each row of texts(owner, text).
WITH morphemes AS {{longest_matches}}, lists AS (
    SELECT owner, list(struct_pack(surface, lemma, reading, pos, pos_en, ctype, cform, conjugation)
                       ORDER BY token_index) AS found
    FROM {{phrase_rows}}
    GROUP BY owner
)
SELECT owner, coalesce(found, []) AS new_tokens FROM texts LEFT JOIN lists USING (owner)
