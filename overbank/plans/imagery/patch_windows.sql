SELECT *, row_number() OVER (PARTITION BY area_id, event_year ORDER BY pixel_row, pixel_col) - 1 AS window_index
FROM (
    SELECT area_id, event_year, state, pixel_row // 8 * 8 AS pixel_row, pixel_col // 8 * 8 AS pixel_col,
           avg(is_flooded) AS flood_fraction
    FROM flood_change_mask JOIN (SELECT DISTINCT area_id, state FROM scenes) USING (area_id)
    GROUP BY ALL
    HAVING count(*) = 64
)
