-- The latest forecast with an hour of each model, series and day.
SELECT model_name, series_id, forecast_date, predicted_hour
FROM saved_forecasts
WHERE predicted_hour IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name, series_id, forecast_date ORDER BY issued_at DESC, forecast_id DESC) = 1
