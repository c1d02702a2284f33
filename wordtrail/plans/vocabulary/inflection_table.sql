WITH variants AS (
    SELECT lemma, surface, coalesce(reading, '') AS reading,
           coalesce(conjugation, '') AS conjugation, count(*) AS seen
    FROM {{stored_tokens}}
    WHERE pos IN ('動詞', '形容詞', '形状詞') AND lemma IS NOT NULL AND surface IS NOT NULL
    GROUP BY ALL
), clicks AS (
    SELECT lemma, surface, count(*) AS checks FROM word_checks GROUP BY ALL
)
SELECT lemma, surface, reading, conjugation,
       (sum(seen) OVER (PARTITION BY lemma, surface))::BIGINT AS occurrences,
       occurrences / sum(seen) OVER (PARTITION BY lemma) AS share,
       coalesce(checks, 0) AS checks
FROM variants LEFT JOIN clicks USING (lemma, surface)
QUALIFY row_number() OVER (PARTITION BY lemma, surface ORDER BY seen DESC, reading, conjugation) = 1
