-- uses: observations
WITH estimates AS (
    SELECT *, abs(peak_hour - round_even(median(peak_hour) OVER (
        PARTITION BY series_id, isodow(obs_date), month(obs_date)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0)) AS miss
    FROM observations WHERE obs_date >= DATE '2022-01-01'
)
SELECT series_id, count(*) AS n_estimated, count(*) FILTER (miss = 0) AS n_exact,
       avg(miss) AS mean_abs_error
FROM estimates WHERE miss IS NOT NULL GROUP BY series_id
