-- uses: observed_scores
SELECT model_name, date_trunc('month', forecast_date)::DATE AS month_start, count(*) AS n_pairs,
       avg(-ln(greatest(probability / total, 1e-15))) AS log_loss
FROM observed_scores WHERE class_hour = actual_hour GROUP BY ALL
