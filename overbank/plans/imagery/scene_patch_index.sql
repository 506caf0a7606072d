WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY state, event_year ORDER BY area_id, pixel_row, pixel_col) - 1 AS number
    FROM sampled_patches
    SEMI JOIN (FROM planned_layers WHERE mode = 'best_coverage' AND layer = 'dem' AND problem IS NULL)
        USING (area_id, event_year)
)
SELECT area_id, event_year, state, number // 1500 AS chunk_id,
       count(*) AS patch_count, avg(flood_fraction) AS flood_fraction
FROM numbered
GROUP BY ALL
