-- Optical and elevation bands on the radar grid, from the four source pixels around each centre.
WITH pairs AS (
    SELECT DISTINCT scene_id, grid_scene_id FROM planned_layers WHERE problem IS NULL AND sensor <> 's1'
), centres AS (
    SELECT p.*, s.sensor, r::INT AS pixel_row, c::INT AS pixel_col,
           (s.origin_y - g.origin_y + (r + 0.5)::DOUBLE * g.pixel_size) / s.pixel_size - 0.5 AS y,
           (g.origin_x - s.origin_x + (c + 0.5)::DOUBLE * g.pixel_size) / s.pixel_size - 0.5 AS x,
           y >= -0.5 AND y < s.height - 0.5 AND x >= -0.5 AND x < s.width - 0.5 AS inside
    FROM pairs p JOIN scenes s USING (scene_id) JOIN scenes g ON g.scene_id = p.grid_scene_id,
         unnest(range(g.height)) AS down(r), unnest(range(g.width)) AS across(c)
), corners AS (
    SELECT *, floor(y)::INT + unnest([0, 0, 1, 1]) AS source_row, floor(x)::INT + unnest([0, 1, 0, 1]) AS source_col
    FROM centres WHERE inside
), weighted AS (
    SELECT k.scene_id, grid_scene_id, k.pixel_row, k.pixel_col, band, value,
           (1 - abs(y - source_row)) * (1 - abs(x - source_col)) AS weight
    FROM corners k
    JOIN scene_pixels v ON v.scene_id = k.scene_id AND v.pixel_row = source_row AND v.pixel_col = source_col
    JOIN scenes s ON s.scene_id = k.scene_id
    WHERE isfinite(value) AND value IS DISTINCT FROM nodata
), interpolated AS (
    SELECT scene_id, grid_scene_id, pixel_row, pixel_col, band, sum(weight * value) / sum(weight) AS value
    FROM weighted GROUP BY ALL HAVING sum(weight) > 1e-6
)
SELECT scene_id, grid_scene_id, pixel_row, pixel_col, band, coalesce(value, 0)::FLOAT::DOUBLE AS value
FROM (SELECT *, unnest(range(if(sensor = 's2', 6, 1))) AS band FROM centres)
LEFT JOIN interpolated USING (scene_id, grid_scene_id, pixel_row, pixel_col, band)
