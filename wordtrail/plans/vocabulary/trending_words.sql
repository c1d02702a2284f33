WITH weekly AS (
    SELECT week, lemma, count(*) AS checks
    FROM {{dated_checks}}
    WHERE lemma IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT now.*, coalesce(earlier.checks, 0) AS previous_checks
    FROM weekly now
    LEFT JOIN weekly earlier ON earlier.lemma = now.lemma AND earlier.week = now.week - 7
)
SELECT week,
       (row_number() OVER (PARTITION BY week
                           ORDER BY checks - previous_checks DESC, lemma))::INT AS rank,
       lemma, checks, previous_checks
FROM compared
WHERE checks > previous_checks
QUALIFY rank <= 10
