-- uses: fill_daily_series
WITH days AS (
    SELECT *, min(is_imputed) OVER (
        PARTITION BY series_id, isodow(obs_date), month(obs_date)) AS is_fallback
    FROM fill_daily_series
)
SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
       count(*) FILTER (is_imputed = 0) AS n_observed,
       count(*) FILTER (is_imputed = 1 AND is_fallback = 0) AS n_seasonal,
       count(*) FILTER (is_fallback = 1) AS n_fallback, avg(is_imputed) AS imputed_share
FROM days GROUP BY ALL
