-- The tests of every leaf of the saved model.
SELECT leaf_id, boost_round, class_hour, leaf_score, len(path_tests) AS n_tests,
       unnest(path_tests, recursive := true)
FROM model_leaves
