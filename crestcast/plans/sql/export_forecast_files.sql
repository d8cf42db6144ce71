-- uses: current_forecasts
SELECT *, strftime(forecast_date, 'predictions_%Y_%m') AS month_label FROM current_forecasts
