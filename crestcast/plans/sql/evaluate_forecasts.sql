-- uses: filled_pairs
WITH pairs AS (
    SELECT *, [model_name, 'all'] AS grp FROM filled_pairs
    UNION ALL SELECT *, [model_name, 'observed'] FROM filled_pairs WHERE is_imputed = 0
)
SELECT grp[1] AS model_name, grp[2] AS scope, * EXCLUDE (grp) FROM ({{group_metrics}})
