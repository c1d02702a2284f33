WITH morphemes AS (SELECT sentence_id AS owner, * FROM tagged_morphemes)
SELECT * RENAME (owner AS sentence_id) FROM {{cleaned_features}}
