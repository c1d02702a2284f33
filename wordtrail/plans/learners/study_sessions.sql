WITH clicks AS (FROM word_checks), marked AS (
    SELECT *, session_number = min(session_number) OVER (PARTITION BY user_id, lemma) AS is_new
    FROM {{session_clicks}}
)
SELECT user_id, session_number, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS checks,
       count(DISTINCT sentence_id) AS sentences, count(DISTINCT lemma) AS words,
       count(DISTINCT lemma) FILTER (is_new) AS new_words
FROM marked
GROUP BY user_id, session_number
