SELECT area_id, event_year, pixel_row, pixel_col, (least(greatest(value, 0), 2700) / 2700)::FLOAT::DOUBLE AS elevation
FROM planned_layers JOIN resampled_pixels USING (scene_id, grid_scene_id)
WHERE mode = 'best_coverage' AND layer = 'dem' AND problem IS NULL
