-- The stored tokens that are words.
SELECT sentence_id, token_index, lemma
FROM {{stored_tokens}}
WHERE lemma <> '' AND coalesce(pos_en, '') NOT IN ('symbol', 'whitespace')
