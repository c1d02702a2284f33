SELECT DISTINCT 'word_check' AS event_type, id, sentence_id,
       coalesce(nullif(user_id, ''), 'anonymous') AS user_id,
       lemma, surface, pos, pos_en, cform, conjugation, reading, url, ts
FROM token_taps
JOIN {{visible_tokens}} USING (sentence_id, token_index)
