-- uses: fill_daily_series
WITH days AS (SELECT * FROM fill_daily_series)
SELECT * EXCLUDE (row_no) FROM ({{row_features}})
