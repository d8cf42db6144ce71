-- uses: fill_daily_series
WITH modes AS (
    SELECT series_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
           peak_hour AS month_mode
    FROM fill_daily_series GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, month ORDER BY count(*) DESC, peak_hour) = 1
)
SELECT m.*, one.month_mode AS mode_last_year, two.month_mode AS mode_two_years_ago,
       coalesce(one.month_mode - two.month_mode, 0) AS historical_mode_diff
FROM modes m
LEFT JOIN modes one ON one.series_id = m.series_id AND one.month = m.month AND one.year = m.year - 1
LEFT JOIN modes two ON two.series_id = m.series_id AND two.month = m.month AND two.year = m.year - 2
