-- uses: fill_daily_series
WITH days AS (
    SELECT * FROM fill_daily_series
    UNION ALL
    SELECT series_id, max(obs_date) + 1, NULL, 0 FROM fill_daily_series GROUP BY series_id
)
SELECT series_id, obs_date AS forecast_date, * EXCLUDE (series_id, row_no, obs_date, peak_hour)
FROM ({{row_features}})
WHERE peak_hour IS NULL
