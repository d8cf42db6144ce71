-- The 23 features of the rows of "days", with lags and windows that count rows.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id ORDER BY obs_date, peak_hour, is_imputed)::INT AS row_no
    FROM days
), modes AS (
    SELECT series_id, year(obs_date) AS y, month(obs_date) AS m, peak_hour AS month_mode
    FROM days WHERE peak_hour IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY series_id, y, m ORDER BY count(*) DESC, peak_hour) = 1
), medians AS (
    SELECT series_id, round_even(median(peak_hour), 0) AS usual FROM days GROUP BY series_id
)
SELECT d.series_id, row_no, obs_date, peak_hour, is_imputed,
       (isodow(obs_date) - 1)::INT AS dow, month(obs_date)::INT AS month,
       day(obs_date)::INT AS day, weekofyear(obs_date)::INT AS weekofyear,
       (isodow(obs_date) >= 6)::INT AS is_weekend,
       (obs_date = date_trunc('month', obs_date))::INT AS is_month_start,
       (obs_date + 1 = date_trunc('month', obs_date + 1))::INT AS is_month_end,
       (obs_date = date_trunc('quarter', obs_date))::INT AS is_quarter_start,
       (obs_date + 1 = date_trunc('quarter', obs_date + 1))::INT AS is_quarter_end,
       (obs_date = date_trunc('year', obs_date))::INT AS is_year_start,
       (obs_date + 1 = date_trunc('year', obs_date + 1))::INT AS is_year_end,
       lag(peak_hour, 1) OVER w AS hour_yesterday, lag(peak_hour, 2) OVER w AS hour_2days_ago,
       lag(peak_hour, 7) OVER w AS hour_7days_ago, lag(peak_hour, 14) OVER w AS hour_14days_ago,
       if(row_no > 7, count(DISTINCT peak_hour) OVER w7, NULL)::INT AS hour_unique_7d,
       EXISTS (SELECT 1 FROM holiday_dates WHERE holiday_date = obs_date)::INT AS is_holiday,
       coalesce(one.month_mode - two.month_mode, 0) AS historical_mode_diff,
       if(row_no > 7, avg(peak_hour) OVER w7, usual) AS hour_mean_7d,
       if(row_no > 7, stddev_samp(peak_hour) OVER w7, usual) AS hour_std_7d,
       if(row_no > 30, median(peak_hour) OVER w30, usual) AS hour_median_30d,
       coalesce(peak_hour - lag(peak_hour, 365) OVER w, usual)::INT AS hour_trend_365d
FROM numbered d
JOIN medians USING (series_id)
LEFT JOIN modes one
    ON one.series_id = d.series_id AND one.y = year(obs_date) - 1 AND one.m = month(obs_date)
LEFT JOIN modes two
    ON two.series_id = d.series_id AND two.y = year(obs_date) - 2 AND two.m = month(obs_date)
WINDOW w AS (PARTITION BY d.series_id ORDER BY row_no),
       w7 AS (PARTITION BY d.series_id ORDER BY row_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY d.series_id ORDER BY row_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
