-- uses: fill_daily_series
WITH kept AS (
    SELECT * FROM fill_daily_series WHERE obs_date < DATE '2025-01-01'
    QUALIFY count(*) OVER (PARTITION BY peak_hour) >= 2
)
SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1)::INT AS day_no,
       day_no >= floor(0.8 * count(*) OVER (PARTITION BY series_id)) AS is_validation,
       if(is_validation, NULL, exp(0.00001 * day_no) * if(is_imputed = 1, 0.7, 1)) AS weight
FROM kept
