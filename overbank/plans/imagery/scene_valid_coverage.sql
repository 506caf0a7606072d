WITH counted AS (
    SELECT scene_id, count(DISTINCT (pixel_row, pixel_col)) FILTER (
               band < if(sensor = 's1', 2, 4)
               AND isfinite(value) AND abs(value) > 1e-6 AND value IS DISTINCT FROM nodata
           ) AS valid_pixels
    FROM scene_pixels JOIN scenes USING (scene_id)
    GROUP BY ALL
)
SELECT scene_id, valid_pixels, valid_pixels / (height::BIGINT * width) AS coverage
FROM scenes LEFT JOIN counted USING (scene_id)
WHERE sensor IN ('s1', 's2')
