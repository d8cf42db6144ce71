-- uses: score_with_saved_model
WITH pairs AS (
    SELECT *, 'all' AS grp FROM score_with_saved_model
    UNION ALL SELECT *, 'observed' FROM score_with_saved_model WHERE is_imputed = 0
)
SELECT grp AS scope, * EXCLUDE (grp) FROM ({{group_metrics}})
