WITH texts AS (
    SELECT position AS owner, * FROM {{decoded}} WHERE source = 'sentence_log'
), replies AS (
    SELECT text, morphemes AS pieces, error
    FROM tagger_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY text)
), morphemes AS (
    SELECT owner, generate_subscripts(pieces, 1) AS morph_index, unnest(pieces, recursive := true)
    FROM texts JOIN replies USING (text)
    WHERE text <> '' AND error IS NULL
      AND len(list_filter(pieces, lambda piece: piece.surface IS NULL)) = 0
), lists AS (
    SELECT owner, list(struct_pack(surface, lemma, reading, pos, pos_en, ctype, cform, conjugation)
                       ORDER BY token_index) AS found
    FROM {{phrase_rows}}
    GROUP BY owner
)
SELECT owner AS log_offset, id, text, url, ts, 'analyzed' AS status,
       coalesce(len(found), 0)::INT AS token_count, coalesce(found, []) AS tokens
FROM texts LEFT JOIN lists USING (owner)
