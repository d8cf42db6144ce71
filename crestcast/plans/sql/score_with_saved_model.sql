-- uses: build_feature_table
WITH features AS (SELECT * FROM build_feature_table WHERE obs_date >= DATE '2025-01-01')
SELECT series_id, obs_date, peak_hour AS actual_hour, is_imputed, class_hour AS predicted_hour,
       probability AS confidence
FROM features JOIN ({{class_probabilities}}) USING (series_id, obs_date)
WHERE is_predicted AND boost_round = (SELECT max(boost_round) FROM model_leaves)
