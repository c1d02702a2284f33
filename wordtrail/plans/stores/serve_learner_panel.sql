WITH clicks AS MATERIALIZED {{ship_checks}}, lists AS {{current_lists}}, users AS (
    SELECT DISTINCT lookup_id AS user_id
    FROM panel_requests
    WHERE kind = 'recs' AND lookup_id IS NOT NULL
), popular AS (
    SELECT lemma, count(*) AS score
    FROM clicks
    WHERE lemma IS NOT NULL
    GROUP BY lemma
    ORDER BY score DESC, lemma
    LIMIT 10
), entries AS (
    SELECT user_id, 'stored' AS section, entry.lemma, entry.score::DOUBLE AS score
    FROM (SELECT user_id, unnest(recs) AS entry FROM users JOIN lists USING (user_id))
    WHERE entry.lemma IS NOT NULL AND entry.score IS NOT NULL
    UNION ALL
    SELECT user_id, 'popular',
           unnest((SELECT list(struct_pack(lemma, score)) FROM popular), recursive := true)
    FROM users ANTI JOIN lists USING (user_id)
)
SELECT user_id, kind AS section, rank, term,
       if(kind = 'conjugation' AND term = '', 'base form (no conjugation)', term) AS label,
       checks::DOUBLE AS score
FROM {{top_terms}} SEMI JOIN users USING (user_id)
UNION ALL
SELECT user_id, section, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, lemma))::INT,
       lemma, lemma, score
FROM entries
