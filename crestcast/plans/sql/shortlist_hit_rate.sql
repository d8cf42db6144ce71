-- uses: observed_scores
SELECT model_name, place AS n_hours, count(*) AS n_pairs,
       sum(count(*) FILTER (class_hour = actual_hour)) OVER (
           PARTITION BY model_name ORDER BY place)::BIGINT AS n_caught,
       n_caught / n_pairs AS hit_rate
FROM observed_scores GROUP BY model_name, place
