-- uses: leaf_tests
-- The saved model's probabilities for the rows of "features", after each of its boosting rounds.
WITH leaves AS (
    SELECT series_id, obs_date, leaf_id, boost_round, class_hour, leaf_score,
           count(*) FILTER (coalesce((value > threshold) = is_above, if_null))
               = min(n_tests) AS applies
    FROM ({{feature_values}}) JOIN leaf_tests USING (feature) GROUP BY ALL
), scores AS (
    SELECT series_id, obs_date, boost_round, class_hour,
           sum(sum(leaf_score * applies::INT)) OVER (
               PARTITION BY series_id, obs_date, class_hour ORDER BY boost_round) AS score
    FROM leaves GROUP BY 1, 2, 3, 4
)
SELECT *, exp(score / 1000) / sum(exp(score / 1000)) OVER classes AS probability,
       row_number() OVER (classes ORDER BY score DESC, class_hour) = 1 AS is_predicted
FROM scores
WINDOW classes AS (PARTITION BY series_id, obs_date, boost_round)
