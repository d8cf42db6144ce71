-- uses: fill_daily_series
WITH counts AS (
    SELECT series_id, (isodow(obs_date) - 1)::INT AS dow, strftime(obs_date, '%a') AS day_name,
           peak_hour, count(*) AS n
    FROM fill_daily_series GROUP BY ALL
), grid AS (
    SELECT series_id, dow, day_name, sum(n) AS total, unnest(range(24))::INT AS peak_hour
    FROM counts GROUP BY series_id, dow, day_name
)
SELECT series_id, dow, peak_hour, day_name, coalesce(n, 0) AS n_days, n_days / total AS share
FROM grid LEFT JOIN counts USING (series_id, dow, day_name, peak_hour)
