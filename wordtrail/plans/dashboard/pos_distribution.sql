SELECT *, checks / sum(checks) OVER () AS share FROM (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, pos_en))::INT AS rank,
           pos_en, count(*) AS checks
    FROM {{dated_checks}}
    WHERE in_period AND pos_en IS NOT NULL
    GROUP BY pos_en
    QUALIFY rank <= 15
)
