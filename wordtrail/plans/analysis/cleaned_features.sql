-- The rows of morphemes(owner, morph_index, surface, ...) with no feature missing.
SELECT DISTINCT owner, morph_index, surface,
       if(lemma NOT IN ('', '*'), lemma, surface) AS lemma,
       if(kana <> '*', kana, '') AS reading,
       if(pos1 <> '*', pos1, '') AS pos,
       coalesce(english, pos) AS pos_en,
       if(ctype <> '*', ctype, '') AS ctype,
       if(cform <> '*', cform, '') AS cform
FROM morphemes
-- English names of the word classes.
LEFT JOIN (VALUES
    ('名詞', 'noun'), ('動詞', 'verb'), ('形容詞', 'adjective'), ('形状詞', 'adj-na'),
    ('副詞', 'adverb'), ('助詞', 'particle'), ('助動詞', 'auxiliary'), ('接続詞', 'conjunction'),
    ('連体詞', 'adnominal'), ('感動詞', 'interjection'), ('代名詞', 'pronoun'), ('接頭辞', 'prefix'),
    ('接尾辞', 'suffix'), ('記号', 'symbol'), ('補助記号', 'symbol'), ('空白', 'whitespace')
) names(pos1, english) USING (pos1)
