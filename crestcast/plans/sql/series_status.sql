-- uses: observations
SELECT series_id, c.series_id IS NOT NULL AS is_listed, zone_code, series_name,
       count(obs_date) AS n_observations, min(obs_date) AS first_date, max(obs_date) AS last_date,
       arg_max(peak_hour, obs_date) AS last_hour
FROM (SELECT series_id FROM series_catalog UNION SELECT series_id FROM peak_reports)
LEFT JOIN series_catalog c USING (series_id)
LEFT JOIN observations USING (series_id)
GROUP BY ALL
