WITH scores AS (
    SELECT DISTINCT model_name, state, event_year, grid_row, grid_col, split_name,
           if(isfinite(target_fraction), target_fraction, NULL) AS target_fraction,
           if(isfinite(pred_fraction), pred_fraction, NULL) AS pred_fraction
    FROM patch_scores
), shown AS (
    SELECT * EXCLUDE split_name FROM scores WHERE split_name = 'validation'
), limits AS (
    SELECT model_name, state, greatest(quantile_cont(target_fraction, 0.98), 0.1) AS target_limit,
           greatest(quantile_cont(pred_fraction, 0.98), 0.1) AS pred_limit
    FROM scores GROUP BY ALL
), cells AS (
    SELECT model_name, state, event_year, r::INT AS grid_row, c::INT AS grid_col
    FROM (SELECT model_name, state, event_year, max(grid_row) AS last_row, max(grid_col) AS last_col
          FROM shown GROUP BY ALL),
         unnest(range(last_row + 1)) AS down(r), unnest(range(last_col + 1)) AS across(c)
)
SELECT *
FROM cells
LEFT JOIN shown USING (model_name, state, event_year, grid_row, grid_col)
JOIN limits USING (model_name, state)
