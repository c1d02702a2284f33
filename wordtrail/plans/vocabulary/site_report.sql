WITH sentences AS (
    SELECT id AS sentence_id, status, translate(
        regexp_extract(coalesce(url, ''), '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM sentence_results
), clicks AS (
    SELECT *, count(lemma) OVER (PARTITION BY host, lemma) AS lemma_checks
    FROM sentences LEFT JOIN word_checks USING (sentence_id)
)
SELECT host, count(DISTINCT sentence_id) AS sentences,
       count(DISTINCT sentence_id) FILTER (status = 'rejected') AS rejected,
       count(id) AS checks, count(DISTINCT user_id) AS users,
       first(lemma ORDER BY lemma_checks DESC, lemma) AS top_lemma
FROM clicks
GROUP BY host
