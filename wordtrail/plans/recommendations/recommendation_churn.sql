WITH paired AS (
    SELECT *, lag(log_offset) OVER history AS previous_offset, lag(words) OVER history AS old_words
    FROM {{published_words}}
    WINDOW history AS (PARTITION BY user_id ORDER BY log_offset)
)
SELECT log_offset, user_id, previous_offset, len(list_intersect(words, old_words))::INT AS kept,
       (len(words) - kept)::INT AS added, (len(old_words) - kept)::INT AS dropped,
       kept / nullif(kept + added + dropped, 0) AS overlap
FROM paired
WHERE previous_offset IS NOT NULL
