-- uses: current_forecasts, observations
SELECT f.*, o.peak_hour AS actual_hour, (f.predicted_hour = o.peak_hour)::INT AS hit
FROM current_forecasts f
JOIN observations o ON o.series_id = f.series_id AND o.obs_date = f.forecast_date
