-- uses: ranked_scores, observations
SELECT s.*, o.peak_hour AS actual_hour
FROM ranked_scores s
JOIN observations o ON o.series_id = s.series_id AND o.obs_date = s.forecast_date
