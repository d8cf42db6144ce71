-- uses: observations
SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start,
       (sum(count(*)) OVER same_month)::BIGINT AS n_days, peak_hour AS month_mode,
       count(*) AS mode_days
FROM observations GROUP BY series_id, month_start, peak_hour
WINDOW same_month AS (PARTITION BY series_id, month_start)
QUALIFY row_number() OVER (same_month ORDER BY count(*) DESC, peak_hour) = 1
