-- uses: build_feature_table
WITH features AS (SELECT * FROM build_feature_table)
SELECT if(obs_date < DATE '2025-01-01', 'train', 'test') AS subset, feature,
       count(value) AS n_values, count(*) - n_values AS n_nulls, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       nullif(corr(value, peak_hour), 'NaN'::DOUBLE) AS label_corr
FROM ({{feature_values}}) JOIN features USING (series_id, obs_date)
GROUP BY 1, 2
