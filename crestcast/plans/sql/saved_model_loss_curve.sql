-- uses: build_feature_table, prepare_training_rows
WITH features AS (
    SELECT f.* FROM build_feature_table f JOIN prepare_training_rows USING (series_id, obs_date)
    WHERE is_validation
), scored AS (
    SELECT boost_round, series_id, obs_date,
           max((is_predicted AND class_hour = peak_hour)::INT) AS hit,
           max(if(class_hour = peak_hour, probability, 0)) AS p_actual
    FROM features JOIN ({{class_probabilities}}) USING (series_id, obs_date) GROUP BY ALL
)
SELECT boost_round, count(*) AS n_days, avg(hit) AS accuracy,
       avg(-ln(greatest(p_actual, 1e-15))) AS log_loss,
       row_number() OVER (ORDER BY log_loss, boost_round) = 1 AS is_best
FROM scored GROUP BY boost_round
