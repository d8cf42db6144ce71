-- uses: fill_daily_series
WITH RECURSIVE moves AS (
    SELECT a.series_id, a.peak_hour AS class_hour, b.peak_hour AS next_hour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.series_id, a.peak_hour) AS chance
    FROM fill_daily_series a
    JOIN fill_daily_series b ON a.series_id = b.series_id AND b.obs_date = a.obs_date + 1
    GROUP BY 1, 2, 3
), walk AS (
    SELECT series_id, 0 AS days_ahead, arg_max(peak_hour, obs_date) AS class_hour,
           max(obs_date) AS forecast_date, 1::DOUBLE AS probability
    FROM fill_daily_series GROUP BY series_id
    UNION ALL
    SELECT series_id, days_ahead + 1, coalesce(next_hour, class_hour), forecast_date + 1,
           sum(probability * coalesce(chance, 1))
    FROM walk LEFT JOIN moves USING (series_id, class_hour)
    WHERE days_ahead < 31 GROUP BY 1, 2, 3, 4
)
SELECT * FROM walk WHERE days_ahead > 0
