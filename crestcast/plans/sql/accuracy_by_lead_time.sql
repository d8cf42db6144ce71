-- uses: observations
SELECT model_name, (forecast_date - issued_at::DATE)::INT AS lead_days, count(*) AS n_pairs,
       count(*) FILTER (predicted_hour = peak_hour) AS n_hits,
       count(*) FILTER (abs(predicted_hour::BIGINT - peak_hour) <= 1) AS n_within_one,
       n_hits / n_pairs AS accuracy, avg(abs(predicted_hour::BIGINT - peak_hour)) AS mean_abs_error
FROM (SELECT DISTINCT * FROM saved_forecasts WHERE predicted_hour IS NOT NULL) f
JOIN observations o ON o.series_id = f.series_id AND o.obs_date = f.forecast_date
GROUP BY 1, 2
