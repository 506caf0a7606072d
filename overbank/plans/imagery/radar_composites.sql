WITH means AS (
    SELECT area_id, event_year, layer, pixel_row, pixel_col,
           coalesce(avg(vv::FLOAT) FILTER (vv + vh > 1e-6), 0)::FLOAT AS mean_vv,
           coalesce(avg(vh::FLOAT) FILTER (vv + vh > 1e-6), 0)::FLOAT AS mean_vh
    FROM planned_layers JOIN radar_features USING (scene_id)
    WHERE mode = 'composite' AND problem IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_vv, mean_vh), mean_vv::DOUBLE AS vv, mean_vh::DOUBLE AS vh,
       (mean_vv - mean_vh)::DOUBLE AS vv_minus_vh, (mean_vv + mean_vh)::DOUBLE AS vv_plus_vh
FROM means
