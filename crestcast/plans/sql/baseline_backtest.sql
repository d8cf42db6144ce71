-- uses: rule_pairs
SELECT rule_name, origin_date, count(*) AS n_pairs,
       count(*) FILTER (predicted_hour = peak_hour) AS n_hits, n_hits / n_pairs AS accuracy,
       count(*) FILTER (is_imputed = 0) AS n_observed,
       count(*) FILTER (is_imputed = 0 AND predicted_hour = peak_hour) AS n_observed_hits
FROM rule_pairs GROUP BY rule_name, origin_date
