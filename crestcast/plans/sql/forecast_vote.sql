-- uses: current_forecasts
SELECT series_id, forecast_date, predicted_hour, count(*)::INT AS n_votes,
       (sum(count(*)) OVER same_day)::INT AS n_models,
       max(predicted_hour) OVER same_day - min(predicted_hour) OVER same_day AS spread
FROM current_forecasts
WHERE predicted_hour BETWEEN 0 AND 23
GROUP BY series_id, forecast_date, predicted_hour
WINDOW same_day AS (PARTITION BY series_id, forecast_date)
QUALIFY row_number() OVER (same_day ORDER BY count(*) DESC, predicted_hour) = 1
