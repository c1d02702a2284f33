-- One row per phrase token of morphemes(owner, morph_index, surface, ...).
WITH roles AS (
    SELECT *, pos IN ('動詞', '形容詞', '形状詞') AS is_head,
           pos IN ('助動詞', '接尾辞') OR (pos = '助詞' AND surface IN ('て', 'で')) AS is_ending
    FROM {{cleaned_features}}
), placed AS (
    SELECT *, max(morph_index) FILTER (is_head) OVER so_far AS last_head,
           if(last_head = max(morph_index) FILTER (NOT is_ending) OVER so_far,
              last_head, morph_index) AS phrase
    FROM roles
    WINDOW so_far AS (PARTITION BY owner ORDER BY morph_index)
), phrases AS (
    SELECT owner, phrase,
           string_agg(surface, '' ORDER BY morph_index) AS surface,
           arg_min(lemma, morph_index) AS lemma,
           string_agg(reading, '' ORDER BY morph_index) AS reading,
           arg_min(pos, morph_index) AS pos,
           arg_min(pos_en, morph_index) AS pos_en,
           arg_min(ctype, morph_index) AS ctype,
           coalesce(arg_max(cform, morph_index) FILTER (cform <> ''), '') AS cform,
           list(meaning ORDER BY morph_index)
               FILTER (morph_index > phrase AND meaning IS NOT NULL) AS meanings
    FROM placed
    -- What an ending means, by its written form.
    LEFT JOIN (VALUES
        ('た', 'past'), ('だ', 'past'), ('ない', 'negative'), ('なかっ', 'negative'),
        ('ぬ', 'negative'), ('ん', 'negative'), ('られ', 'potential/passive'),
        ('れ', 'potential/passive'), ('せ', 'causative'), ('させ', 'causative'),
        ('たい', 'desiderative'), ('ます', 'polite'), ('ませ', 'polite'), ('ば', 'conditional'),
        ('う', 'volitional'), ('よう', 'volitional'), ('て', 'te-form'), ('で', 'te-form'),
        ('てる', 'progressive')
    ) endings(surface, meaning) USING (surface)
    GROUP BY owner, phrase
)
SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY phrase) - 1)::INT AS token_index,
       surface, lemma, reading, pos, pos_en, ctype, cform,
       coalesce(array_to_string(
           list_filter(meanings, lambda meaning, place: list_position(meanings, meaning) = place),
           ' · '), '') AS conjugation
FROM phrases
