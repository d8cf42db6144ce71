-- uses: observations
WITH reports AS (
    SELECT r.*, o.peak_hour AS current_hour, r.received_at::DATE - r.obs_date AS delay,
           coalesce(r.peak_hour BETWEEN 0 AND 23, false) AS has_hour
    FROM peak_reports r LEFT JOIN observations o USING (series_id, obs_date)
)
SELECT sender_id, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
       count(DISTINCT report_id) FILTER (obs_date IS NULL) AS n_no_date,
       count(DISTINCT report_id) FILTER (NOT has_hour) AS n_bad_hour,
       count(DISTINCT report_id) FILTER (has_hour AND delay > 7) AS n_late,
       count(DISTINCT report_id) FILTER (has_hour AND delay < 0) AS n_future,
       count(DISTINCT report_id) FILTER (has_hour AND peak_hour <> current_hour) AS n_overruled
FROM reports GROUP BY sender_id
