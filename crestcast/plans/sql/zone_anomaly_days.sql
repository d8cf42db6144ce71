-- uses: cluster_peak_days
WITH hours AS (
    SELECT coalesce(zone_code, '(none)') AS zone_code, obs_date, peak_hour, count(*) AS n,
           count(*) FILTER (is_anomaly) AS n_odd
    FROM cluster_peak_days LEFT JOIN series_catalog USING (series_id)
    WHERE is_imputed = 0 GROUP BY ALL
)
SELECT zone_code, obs_date, sum(n)::BIGINT AS n_series, sum(n_odd)::BIGINT AS n_anomalies,
       n_anomalies / n_series AS anomaly_share,
       first(peak_hour ORDER BY n_odd DESC, peak_hour) AS common_hour,
       row_number() OVER (PARTITION BY zone_code ORDER BY n_anomalies DESC, obs_date)::INT AS place
FROM hours GROUP BY zone_code, obs_date HAVING n_anomalies > 0
