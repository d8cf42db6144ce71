-- uses: fill_daily_series
SELECT peak_hour, count(*) FILTER (obs_date < DATE '2025-01-01') AS n_before,
       count(*) - n_before AS n_after, count(*) FILTER (is_imputed = 1) AS n_imputed,
       count(DISTINCT series_id) AS n_series, n_before < 2 AS is_rare
FROM fill_daily_series GROUP BY peak_hour
