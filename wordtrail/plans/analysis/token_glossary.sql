SELECT sentence_id, token_index::INT AS token_index, surface, lemma, reading, conjugation,
       if(pos_en = '', 'other', pos_en) AS word_class,
       if(pos_en = '', pos, pos || ' (' || pos_en || ')') AS pos_label,
       coalesce(cform || ' (' || gloss || ')', cform) AS form_label,
       {{dictionary_link}} AS link
FROM {{visible_tokens}}
-- English glosses of the inflected forms.
LEFT JOIN (VALUES
    ('連用形-一般', 'continuative (-masu stem)'), ('連用形-促音便', 'continuative (て/た)'),
    ('未然形-一般', 'irrealis (negative stem)'), ('終止形-一般', 'terminal (dictionary)'),
    ('連体形-一般', 'attributive'), ('仮定形-一般', 'hypothetical (-ば)'),
    ('命令形', 'imperative'), ('意志推量形', 'volitional')
) glosses(cform, gloss) USING (cform)
