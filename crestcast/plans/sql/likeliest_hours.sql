-- uses: ranked_scores
SELECT score_id, place, series_id, model_name, forecast_date, class_hour, probability
FROM ranked_scores WHERE place <= 3
