WITH sentences AS (
    SELECT list(if(pos1 <> '*', pos1, '') ORDER BY morph_index) AS classes
    FROM (SELECT DISTINCT * FROM tagged_morphemes)
    GROUP BY sentence_id
), steps AS (
    SELECT unnest(['BOS'] || classes) AS left_pos, unnest(classes || ['EOS']) AS right_pos
    FROM sentences
)
SELECT left_pos, right_pos, count(*) AS transitions,
       floor(-700 * ln(1 + count(*) * sum(count(*)) OVER ()
                           / sum(count(*)) OVER (PARTITION BY left_pos)
                           / sum(count(*)) OVER (PARTITION BY right_pos)))::INT AS link_cost
FROM steps
WHERE left_pos <> '' AND right_pos <> ''
GROUP BY left_pos, right_pos
