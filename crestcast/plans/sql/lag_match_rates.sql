-- uses: observations
WITH lagged AS (
    SELECT *, unnest(range(1, 15) || [30, 364, 365])::INT AS lag_days FROM observations
)
SELECT a.series_id, lag_days, count(*) AS n_pairs,
       count(*) FILTER (a.peak_hour = b.peak_hour) AS n_equal, n_equal / n_pairs AS match_rate,
       avg(abs(a.peak_hour - b.peak_hour)) AS mean_abs_diff
FROM lagged a
JOIN observations b ON a.series_id = b.series_id AND b.obs_date = a.obs_date - lag_days
GROUP BY 1, 2
