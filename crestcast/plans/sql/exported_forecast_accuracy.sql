-- uses: import_forecast_files, observations
WITH pairs AS (
    SELECT f.series_id AS grp, peak_hour AS actual_hour, predicted_hour
    FROM import_forecast_files f
    JOIN observations o ON o.series_id = f.series_id AND obs_date = forecast_date
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY f.series_id, forecast_date ORDER BY export_id DESC, line_no DESC) = 1
)
SELECT * RENAME (grp AS series_id) FROM ({{group_metrics}})
