SELECT (row_number() OVER (ORDER BY count(*) DESC, conjugation))::INT AS rank,
       conjugation, count(*) AS checks
FROM {{dated_checks}}
WHERE in_period AND conjugation IS NOT NULL
GROUP BY conjugation
QUALIFY rank <= 20
