-- uses: observations
WITH zoned AS (
    SELECT coalesce(zone_code, '(none)') AS zone_code, month(obs_date)::INT AS month, peak_hour,
           series_id
    FROM observations LEFT JOIN series_catalog USING (series_id)
), levels AS (
    SELECT 'zone_month' AS level, * FROM zoned
    UNION ALL SELECT 'zone', zone_code, 0, peak_hour, series_id FROM zoned
    UNION ALL SELECT 'total', '(all)', 0, peak_hour, series_id FROM zoned
)
SELECT level, zone_code, month, peak_hour, count(*) AS n_days,
       count(DISTINCT series_id) AS n_series,
       n_days / sum(n_days) OVER (PARTITION BY level, zone_code, month) AS share
FROM levels GROUP BY level, zone_code, month, peak_hour
