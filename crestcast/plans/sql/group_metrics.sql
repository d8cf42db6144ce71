-- Accuracy and weighted metrics for each "grp" of the rows of "pairs".
WITH actual AS (
    SELECT grp, actual_hour AS class_hour, count(*) AS support,
           count(*) FILTER (actual_hour = predicted_hour) AS hits
    FROM pairs GROUP BY ALL
), predicted AS (
    SELECT grp, predicted_hour AS class_hour, count(*) AS calls
    FROM pairs GROUP BY ALL
)
SELECT grp, sum(support)::BIGINT AS n_pairs, sum(hits) / n_pairs AS accuracy,
       sum(hits) / sum(calls) AS matrix_accuracy,
       sum(support * coalesce(hits / calls, 0)) / n_pairs AS weighted_precision,
       sum(support * (hits / support)) / n_pairs AS weighted_recall,
       sum(support * 2 * hits / (support + coalesce(calls, 0))) / n_pairs AS weighted_f1,
       max(support) / n_pairs AS majority_rate
FROM actual LEFT JOIN predicted USING (grp, class_hour)
GROUP BY grp
