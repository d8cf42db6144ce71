WITH history AS (
    WITH peak_reports AS (
        SELECT * FROM peak_reports WHERE received_at < TIMESTAMP '2025-01-01')
    SELECT * FROM ({{cluster_peak_days}})
)
SELECT DISTINCT report_id, series_id, obs_date, peak_hour,
       if(series_id IN (SELECT series_id FROM history), 'outlier', 'no_history') AS reason
FROM peak_reports r
WHERE received_at >= TIMESTAMP '2025-01-01' AND obs_date IS NOT NULL AND peak_hour BETWEEN 0 AND 23
  AND NOT EXISTS (
    SELECT 1 FROM history h
    WHERE h.series_id = r.series_id AND point_kind = 'core'
      AND sqrt((isodow(h.obs_date) - isodow(r.obs_date)) ** 2
               + (month(h.obs_date) - month(r.obs_date)) ** 2
               + ((isodow(h.obs_date) >= 6) <> (isodow(r.obs_date) >= 6))::INT
               + (h.peak_hour - r.peak_hour) ** 2) <= 1.5)
