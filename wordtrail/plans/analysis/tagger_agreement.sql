WITH tagged AS (
    SELECT sentence_id AS owner, morph_index, surface, if(pos1 <> '*', pos1, '') AS pos,
           sum(length(surface)) OVER (PARTITION BY sentence_id ORDER BY morph_index) AS ends_at
    FROM (SELECT DISTINCT * FROM tagged_morphemes)
), texts AS (
    SELECT owner, string_agg(surface, '' ORDER BY morph_index) AS text FROM tagged GROUP BY owner
), split AS (
    SELECT owner, surface, if(pos1 <> '*', pos1, '') AS split_pos,
           place + length(surface) - 1 AS ends_at
    FROM {{longest_matches}}
)
SELECT pos, count(*) AS morphemes, count(split_pos) AS same_span,
       count(*) FILTER (split_pos = pos) AS same_pos, same_span / morphemes AS span_recall
FROM tagged LEFT JOIN split USING (owner, surface, ends_at)
GROUP BY pos
