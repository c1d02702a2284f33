WITH chains AS (
    SELECT conjugation, false AS clicked, NULL::TEXT AS user_id FROM {{stored_tokens}}
    UNION ALL
    SELECT conjugation, true, user_id FROM word_checks
)
SELECT meaning, count(*) FILTER (NOT clicked) AS tokens, count(*) FILTER (clicked) AS checks,
       count(DISTINCT user_id) AS users, checks / nullif(tokens, 0) AS checks_per_token
FROM (SELECT *, unnest(list_distinct(string_split(conjugation, ' · '))) AS meaning FROM chains)
WHERE meaning <> ''
GROUP BY meaning
