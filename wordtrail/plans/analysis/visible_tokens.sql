-- The tokens that a learner can click, with their missing fields filled in.
SELECT sentence_id, token_index, surface, coalesce(nullif(lemma, ''), surface) AS lemma,
       coalesce(reading, '') AS reading, coalesce(pos, '') AS pos, coalesce(pos_en, '') AS pos_en,
       coalesce(cform, '') AS cform, coalesce(conjugation, '') AS conjugation,
       coalesce(url, '') AS url
FROM {{stored_tokens}}
WHERE status <> 'rejected' AND regexp_matches(surface, '[^\x09-\x0D\x{FEFF}\p{Z}]')
