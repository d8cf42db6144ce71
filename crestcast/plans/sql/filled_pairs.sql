-- uses: current_forecasts, fill_daily_series
SELECT f.*, d.peak_hour AS actual_hour, d.is_imputed
FROM current_forecasts f
JOIN fill_daily_series d ON d.series_id = f.series_id AND d.obs_date = f.forecast_date
