WITH clicks AS (
    SELECT * FROM {{gated_events}}
    WHERE outcome = 'check' AND id IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY id)
)
SELECT * FROM {{top_terms}}
