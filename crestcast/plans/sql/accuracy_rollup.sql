-- uses: observed_pairs
WITH zoned AS (
    SELECT model_name, series_id, hit, coalesce(zone_code, '(none)') AS zone_code,
           strftime(forecast_date, '%Y-%m') AS month_label
    FROM observed_pairs LEFT JOIN series_catalog USING (series_id)
), levels AS (
    SELECT 'zone_month' AS level, * FROM zoned
    UNION ALL SELECT 'zone', model_name, series_id, hit, zone_code, '(all)' FROM zoned
    UNION ALL SELECT 'month', model_name, series_id, hit, '(all)', month_label FROM zoned
    UNION ALL SELECT 'total', model_name, series_id, hit, '(all)', '(all)' FROM zoned
)
SELECT model_name, level, zone_code, month_label, count(*) AS n_pairs,
       count(DISTINCT series_id) AS n_series, sum(hit)::BIGINT AS n_hits, avg(hit) AS accuracy
FROM levels GROUP BY ALL
