-- uses: fill_daily_series
SELECT *, [isodow(obs_date) - 1, month(obs_date), (isodow(obs_date) >= 6)::INT, peak_hour] AS point,
       min(obs_date) OVER (PARTITION BY series_id, point) AS point_id
FROM fill_daily_series
