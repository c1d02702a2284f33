WITH clicks AS (FROM word_checks)
SELECT user_id, kind, rank, term,
       if(kind = 'conjugation' AND term = '', 'base form (no conjugation)', term) AS label, checks
FROM {{top_terms}}
