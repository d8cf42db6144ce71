-- The 24 entries of each usable list of probabilities, ranked.
WITH entries AS (
    SELECT * EXCLUDE (hour_probs), unnest(hour_probs) AS probability,
           (generate_subscripts(hour_probs, 1) - 1)::INT AS class_hour
    FROM hour_scores
    WHERE len(hour_probs) = 24
)
SELECT *, sum(probability) OVER list AS total,
       row_number() OVER (list ORDER BY probability DESC, class_hour)::INT AS place
FROM entries
WINDOW list AS (PARTITION BY score_id)
QUALIFY count(*) FILTER (probability BETWEEN 0 AND 1) OVER list = 24 AND total > 0
