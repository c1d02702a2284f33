-- The distinct words of every published list.
SELECT position AS log_offset, arrived_at AS logged_at, user_id,
       list_distinct(list_transform(coalesce(recs, []), lambda entry: entry.lemma)) AS words
FROM {{decoded}}
WHERE source = 'rec_log' AND user_id IS NOT NULL
