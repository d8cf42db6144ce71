-- uses: current_forecasts, cluster_peak_days
SELECT model_name, is_imputed, point_kind, count(*) AS n_pairs,
       count(*) FILTER (predicted_hour = peak_hour) AS n_hits, n_hits / n_pairs AS accuracy,
       (n_pairs - n_hits)
           / nullif(sum(n_pairs - n_hits) OVER (PARTITION BY model_name), 0) AS miss_share
FROM current_forecasts f
JOIN cluster_peak_days d ON d.series_id = f.series_id AND d.obs_date = f.forecast_date
GROUP BY model_name, is_imputed, point_kind
