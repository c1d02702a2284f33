WITH lone_words AS (
    SELECT user_id, sentence_id, min(lemma) AS word
    FROM word_checks
    WHERE user_id IS NOT NULL AND lemma <> ''
    GROUP BY user_id, sentence_id
    HAVING count(DISTINCT lemma) = 1
)
SELECT user_id, word AS lemma, sentence_id,
       string_agg(if(tokens.lemma = word, '［…］', surface), '' ORDER BY token_index) AS cloze,
       first(surface ORDER BY token_index) FILTER (tokens.lemma = word) AS answer
FROM lone_words JOIN {{stored_tokens}} tokens USING (sentence_id)
GROUP BY user_id, word, sentence_id
HAVING bool_or(tokens.lemma = word)
QUALIFY row_number() OVER (PARTITION BY user_id, word ORDER BY count(*), sentence_id) = 1
