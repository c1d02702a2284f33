WITH lists AS (
    SELECT user_id, arg_max(words, log_offset) AS words FROM {{published_words}} GROUP BY user_id
), shown AS (
    SELECT user_id, unnest(words) AS lemma FROM lists
)
SELECT lemma, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / (SELECT count(*) FROM lists) AS user_share,
       count(DISTINCT user_id) FILTER (id IS NOT NULL) AS users_who_checked,
       (SELECT count(*) FROM word_checks anyone WHERE anyone.lemma = shown.lemma) AS total_checks
FROM shown LEFT JOIN word_checks USING (user_id, lemma)
GROUP BY lemma
