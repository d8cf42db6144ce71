-- uses: filled_pairs
SELECT model_name, actual_hour, predicted_hour, count(series_id) AS n_pairs
FROM (SELECT DISTINCT model_name, actual_hour FROM filled_pairs)
JOIN (SELECT DISTINCT model_name, actual_hour AS predicted_hour FROM filled_pairs)
    USING (model_name)
LEFT JOIN filled_pairs USING (model_name, actual_hour, predicted_hour)
GROUP BY ALL
