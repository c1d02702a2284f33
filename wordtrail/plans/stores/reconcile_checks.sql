WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS deliveries
    FROM {{decoded}}
    WHERE source = 'check_log' AND id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY id)
), compared AS (
    SELECT sent.id, deliveries, kept.id IS NULL AS missing, concat_ws(',',
        if(sent.sentence_id IS DISTINCT FROM kept.sentence_id, 'sentence_id', NULL),
        if(sent.user_id IS DISTINCT FROM kept.user_id, 'user_id', NULL),
        if(sent.lemma IS DISTINCT FROM kept.lemma, 'lemma', NULL),
        if(sent.surface IS DISTINCT FROM kept.surface, 'surface', NULL),
        if(sent.pos IS DISTINCT FROM kept.pos, 'pos', NULL),
        if(sent.pos_en IS DISTINCT FROM kept.pos_en, 'pos_en', NULL),
        if(sent.cform IS DISTINCT FROM kept.cform, 'cform', NULL),
        if(sent.conjugation IS DISTINCT FROM kept.conjugation, 'conjugation', NULL),
        if(sent.reading IS DISTINCT FROM kept.reading, 'reading', NULL),
        if(sent.url IS DISTINCT FROM kept.url, 'url', NULL),
        if(sent.ts IS DISTINCT FROM floor(epoch_us(kept.ts) / 1000), 'ts', NULL)) AS fields
    FROM sent LEFT JOIN word_checks kept ON kept.id = sent.id
)
SELECT id, deliveries,
       CASE WHEN missing THEN 'missing' WHEN fields = '' THEN 'same' ELSE 'changed' END AS state,
       if(missing, '', fields) AS changed_fields
FROM compared
