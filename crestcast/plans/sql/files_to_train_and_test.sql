-- uses: load_peak_files
WITH latest AS (
    SELECT file_id FROM peak_files
    QUALIFY row_number() OVER (
        PARTITION BY series_id, file_name ORDER BY delivered_at DESC, file_id DESC) = 1
), days AS (
    SELECT * FROM load_peak_files JOIN latest USING (file_id) WHERE peak_hour IS NOT NULL
)
SELECT series_id, row_no, obs_date, peak_hour,
       if(obs_date < DATE '2025-01-01', 'train', 'test') AS subset,
       * EXCLUDE (series_id, row_no, obs_date, peak_hour)
FROM ({{row_features}})
