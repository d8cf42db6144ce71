-- uses: fill_daily_series
WITH counts AS (
    SELECT series_id, month(obs_date)::INT AS month, peak_hour, count(*) AS n
    FROM fill_daily_series GROUP BY ALL
), grid AS (
    SELECT series_id, month, sum(n) AS total, unnest(range(24))::INT AS peak_hour
    FROM counts GROUP BY series_id, month
)
SELECT series_id, month, peak_hour, coalesce(n, 0) AS n_days, n_days / total AS share
FROM grid LEFT JOIN counts USING (series_id, month, peak_hour)
