-- uses: ingest_peak_files
SELECT l.series_id, obs_date, peak_hour, file_id, line_no
FROM ingest_peak_files l JOIN peak_files f USING (file_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY l.series_id, obs_date ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
