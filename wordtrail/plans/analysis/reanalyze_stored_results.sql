WITH texts AS (
    SELECT id AS owner, text, coalesce(tokens, []) AS old_tokens
    FROM sentence_results
    WHERE status = 'analyzed'
), places AS (
    SELECT owner AS id, len(old_tokens)::INT AS old_count, len(new_tokens)::INT AS new_count,
           unnest(range(greatest(old_count, new_count))) AS place,
           unnest(old_tokens) AS was, unnest(new_tokens) AS now
    FROM texts JOIN {{token_lists}} USING (owner)
)
SELECT id, old_count, new_count, min(place)::INT AS first_difference
FROM places
WHERE place >= least(old_count, new_count)
   OR was.surface IS DISTINCT FROM now.surface OR was.lemma IS DISTINCT FROM now.lemma
GROUP BY ALL
