WITH users AS (
    SELECT DISTINCT lookup_id AS user_id
    FROM panel_requests
    WHERE kind = 'recs' AND lookup_id IS NOT NULL
), lists AS {{current_lists}}, entries AS (
    SELECT user_id, 'stored' AS source, entry.lemma, entry.score::DOUBLE AS score
    FROM (SELECT user_id, unnest(recs) AS entry FROM users JOIN lists USING (user_id))
    WHERE entry.lemma IS NOT NULL AND entry.score IS NOT NULL
    UNION ALL
    SELECT user_id, 'popular',
           unnest((SELECT list(struct_pack(lemma, score)) FROM {{popular_words}}),
                  recursive := true)
    FROM users ANTI JOIN lists USING (user_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, lemma))::INT AS rank,
       source, lemma, score,
       if(score = floor(score), score::HUGEINT::TEXT, score::DECIMAL(38, 2)::TEXT) AS score_label,
       {{dictionary_link}} AS link
FROM entries
