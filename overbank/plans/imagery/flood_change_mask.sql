WITH radar AS (
    SELECT area_id, event_year, layer, pixel_row, pixel_col, vv::FLOAT AS vv, vh::FLOAT AS vh
    FROM planned_layers JOIN radar_features USING (scene_id)
    WHERE mode = 'best_coverage' AND problem IS NULL
)
SELECT area_id, event_year, pixel_row, pixel_col,
       ((f.vh - p.vh < -0.05::FLOAT AND f.vh < 0.52::FLOAT)
        OR (f.vv - p.vv < -0.05::FLOAT AND f.vv < 0.55::FLOAT))::INT AS is_flooded
FROM radar p JOIN radar f USING (area_id, event_year, pixel_row, pixel_col)
WHERE p.layer = 's1_pre' AND f.layer = 's1_flood'
