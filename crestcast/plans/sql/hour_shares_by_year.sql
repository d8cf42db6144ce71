-- uses: fill_daily_series
WITH counts AS (
    SELECT series_id, year(obs_date)::INT AS year, peak_hour, count(*) AS n
    FROM fill_daily_series GROUP BY ALL
)
SELECT series_id, year, peak_hour, coalesce(n, 0) AS n_days, n_days / total AS share
FROM (SELECT series_id, year, sum(n) AS total FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT series_id, peak_hour FROM counts) USING (series_id)
LEFT JOIN counts USING (series_id, year, peak_hour)
