-- uses: next_day_features
WITH features AS (
    SELECT * RENAME (forecast_date AS obs_date), NULL AS peak_hour FROM next_day_features
)
SELECT series_id, obs_date AS forecast_date, class_hour AS predicted_hour, probability AS confidence
FROM ({{class_probabilities}})
WHERE is_predicted AND boost_round = (SELECT max(boost_round) FROM model_leaves)
