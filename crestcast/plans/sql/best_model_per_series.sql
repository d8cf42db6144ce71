-- uses: observed_pairs
WITH common_days AS (
    SELECT *, count(DISTINCT model_name) OVER (PARTITION BY series_id)::INT AS n_models
    FROM observed_pairs
    QUALIFY count(*) OVER (PARTITION BY series_id, forecast_date) = n_models
), totals AS (
    SELECT series_id, model_name, n_models, count(*) AS n_days, sum(hit)::BIGINT AS n_hits,
           avg(hit) AS accuracy
    FROM common_days GROUP BY ALL
)
SELECT *, n_hits - lead(n_hits) OVER best_first AS margin
FROM totals
WINDOW best_first AS (PARTITION BY series_id ORDER BY n_hits DESC, model_name)
QUALIFY row_number() OVER best_first = 1
