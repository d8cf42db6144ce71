-- uses: cluster_peak_days
WITH totals AS (
    SELECT series_id, count(*) AS n_days, count(*) FILTER (is_anomaly) AS n_anomalies
    FROM cluster_peak_days GROUP BY series_id
), examples AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date)::INT AS number
    FROM cluster_peak_days WHERE is_anomaly QUALIFY number <= 5
)
SELECT series_id, coalesce(number, 0) AS example_no, obs_date, peak_hour, n_days, n_anomalies
FROM totals LEFT JOIN examples USING (series_id)
