-- Optical channels in both modes. Layers are stored in single precision, hence the casts.
WITH scaled AS (
    SELECT mode, area_id, event_year, layer, pixel_row, pixel_col, band,
           least(greatest(value / if(max(value) OVER (PARTITION BY mode, scene_id, band) > 2, 10000, 1), 0), 1)
               ::FLOAT::DOUBLE AS share
    FROM planned_layers JOIN resampled_pixels USING (scene_id, grid_scene_id)
    WHERE sensor = 's2' AND problem IS NULL
), merged AS (
    SELECT * EXCLUDE share, coalesce(avg(share) FILTER (mode <> 'composite' OR share > 1e-6), 0)::FLOAT::DOUBLE AS value
    FROM scaled GROUP BY ALL
), bands AS (
    SELECT * EXCLUDE (band, value),
           max(value) FILTER (band = 0) AS blue, max(value) FILTER (band = 1) AS green,
           max(value) FILTER (band = 2) AS red, max(value) FILTER (band = 3) AS nir,
           max(value) FILTER (band = 4) AS swir1, max(value) FILTER (band = 5) AS swir2
    FROM merged GROUP BY ALL
)
SELECT *, ((nir - red) / (nir + red + 1e-6))::FLOAT::DOUBLE AS ndvi,
       ((green - nir) / (green + nir + 1e-6))::FLOAT::DOUBLE AS ndwi,
       ((green - swir1) / (green + swir1 + 1e-6))::FLOAT::DOUBLE AS mndwi,
       ((swir1 - nir) / (swir1 + nir + 1e-6))::FLOAT::DOUBLE AS ndbi
FROM bands
