-- uses: filled_pairs
WITH actual AS (
    SELECT model_name, actual_hour AS class_hour, count(*) AS support,
           count(*) FILTER (actual_hour = predicted_hour) AS hits
    FROM filled_pairs GROUP BY ALL
), predicted AS (
    SELECT model_name, predicted_hour AS class_hour, count(*) AS calls
    FROM filled_pairs GROUP BY ALL
)
SELECT model_name, class_hour, coalesce(support, 0) AS n_actual, coalesce(calls, 0) AS n_predicted,
       coalesce(hits, 0) AS n_hits, coalesce(hits / calls, 0) AS class_precision,
       coalesce(hits / support, 0) AS class_recall,
       2 * n_hits / (n_actual + n_predicted) AS class_f1
FROM actual FULL JOIN predicted USING (model_name, class_hour)
