-- uses: current_forecasts, rule_pairs
SELECT model_name, rule_name, count(*) AS n_pairs,
       count(*) FILTER (f.predicted_hour = peak_hour) AS n_hits, n_hits / n_pairs AS accuracy,
       count(*) FILTER (r.predicted_hour = peak_hour) AS n_rule_hits,
       1 - (n_pairs - n_hits) / nullif(n_pairs - n_rule_hits, 0) AS skill
FROM current_forecasts f
JOIN rule_pairs r ON r.series_id = f.series_id AND r.obs_date = f.forecast_date
WHERE is_imputed = 0 GROUP BY model_name, rule_name
