-- uses: observations
WITH kinds AS (
    SELECT *, date_trunc('month', obs_date) AS month_start,
           CASE WHEN obs_date IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
                WHEN isodow(obs_date) >= 6 THEN 'weekend'
                WHEN obs_date + 1 IN (SELECT holiday_date FROM holiday_dates) THEN 'before_holiday'
                WHEN obs_date - 1 IN (SELECT holiday_date FROM holiday_dates) THEN 'after_holiday'
                ELSE 'ordinary' END AS day_kind
    FROM observations
), medians AS (
    SELECT series_id, month_start, median(peak_hour) AS usual
    FROM kinds WHERE day_kind = 'ordinary' GROUP BY ALL
)
SELECT day_kind, month(obs_date)::INT AS month, count(*) AS n_days,
       count(*) FILTER (peak_hour < usual) AS n_earlier,
       count(*) FILTER (peak_hour > usual) AS n_later, avg(peak_hour - usual) AS mean_shift
FROM kinds JOIN medians USING (series_id, month_start) GROUP BY ALL
