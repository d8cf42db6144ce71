-- uses: observed_scores
SELECT model_name, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS n_pairs,
       count(*) FILTER (class_hour = actual_hour) AS n_hits, n_hits / n_pairs AS hit_rate,
       avg(probability) AS mean_confidence
FROM observed_scores WHERE place = 1 GROUP BY 1, 2
