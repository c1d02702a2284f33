WITH shipped AS (
    SELECT id, sentence_id, user_id, lemma, surface, pos, pos_en, cform, conjugation, reading, url,
           CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamptz(ts * 1000) END AS ts
    FROM {{decoded}}
    WHERE source = 'check_log' AND id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY id)
)
SELECT * FROM shipped
UNION ALL BY NAME
SELECT * FROM word_checks ANTI JOIN shipped USING (id)
