WITH shown AS (
    SELECT *,
           strftime(time_bucket(INTERVAL 12 HOUR, ts AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M') AS half
    FROM {{dated_checks}}
    WHERE in_period
), scoped AS (
    SELECT 'all' AS scope, * REPLACE ('' AS user_id) FROM shown
    UNION ALL
    SELECT 'user', * FROM shown WHERE user_id IS NOT NULL
), cells(scope, user_id, panel, bucket, most) AS (
    SELECT scope, user_id, 'words', lemma, 50 FROM scoped
    UNION ALL
    SELECT scope, user_id, 'conjugations', conjugation, 20 FROM scoped
    UNION ALL
    SELECT scope, user_id, 'time', half, NULL FROM scoped
    UNION ALL
    SELECT scope, user_id, 'pos', pos_en, 15 FROM scoped WHERE scope = 'all'
)
SELECT scope, user_id, panel,
       (row_number() OVER (PARTITION BY scope, user_id, panel
                           ORDER BY if(panel = 'time', 0, count(*)) DESC, bucket))::INT AS rank,
       bucket, count(*) AS checks
FROM cells
WHERE bucket IS NOT NULL
GROUP BY scope, user_id, panel, bucket, most
QUALIFY most IS NULL OR rank <= most
UNION ALL
SELECT 'all', '', 'total', 1, '', count(*) FROM shown
