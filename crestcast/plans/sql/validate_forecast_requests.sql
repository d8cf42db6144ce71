WITH months AS (
    SELECT make_date(2025, unnest(range(1, 13)), 1) AS first_day
)
SELECT request_id, series_id, month(first_day)::INT AS month_no, first_day,
       last_day(first_day) AS last_day, strftime(first_day, 'predictions_%Y_%m.csv') AS file_name,
       CASE WHEN coalesce(month_name, '') = '' THEN 'no_month'
            WHEN first_day IS NULL THEN 'bad_month'
            WHEN EXISTS (
                SELECT 1 FROM peak_reports p
                WHERE p.series_id = r.series_id AND peak_hour BETWEEN 0 AND 23
                  AND obs_date >= DATE '2022-01-01' AND obs_date < first_day) THEN 'ok'
            ELSE 'no_history' END AS status
FROM (SELECT DISTINCT * FROM forecast_requests) r
LEFT JOIN months ON month_name = monthname(first_day)
