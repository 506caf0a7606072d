WITH places AS (
    SELECT scene_id, pixel_row, unnest(range(width))::INT AS pixel_col
    FROM (SELECT *, unnest(range(height))::INT AS pixel_row FROM scenes
          WHERE sensor = 's1' AND band_count >= 2 AND scene_id IN (SELECT scene_id FROM scene_tiles))
), decibels AS (
    SELECT scene_id, pixel_row, pixel_col, max(value) FILTER (band = 0) AS vv_db, max(value) FILTER (band = 1) AS vh_db
    FROM scene_pixels
    WHERE NOT isnan(value)
    GROUP BY ALL
)
SELECT scene_id, pixel_row, pixel_col,
       (least(greatest(coalesce(vv_db, -30), -30), 5) + 30) / 35 AS vv,
       (least(greatest(coalesce(vh_db, -30), -35), 0) + 35) / 35 AS vh,
       vv - vh AS vv_minus_vh, vv + vh AS vv_plus_vh
FROM places LEFT JOIN decibels USING (scene_id, pixel_row, pixel_col)
