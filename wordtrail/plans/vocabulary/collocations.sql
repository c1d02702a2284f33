WITH words AS {{word_tokens}}, pairs AS (
    SELECT one.lemma, other.lemma AS next_lemma, count(*) AS occurrences,
           2 * count(*) / (sum(count(*)) OVER (PARTITION BY one.lemma)
                           + sum(count(*)) OVER (PARTITION BY other.lemma)) AS dice
    FROM words one
    JOIN words other
        ON other.sentence_id = one.sentence_id AND other.token_index = one.token_index + 1
    GROUP BY one.lemma, other.lemma
)
SELECT lemma, (row_number() OVER (PARTITION BY lemma ORDER BY dice DESC, next_lemma))::INT AS rank,
       next_lemma, occurrences, dice
FROM pairs
WHERE occurrences >= 2
QUALIFY rank <= 5
