SELECT area_id, event_year, state, sum(is_flooded)::BIGINT AS flooded_pixels, avg(is_flooded) AS flood_pixel_fraction
FROM flood_change_mask JOIN (SELECT DISTINCT area_id, state FROM scenes) USING (area_id)
GROUP BY ALL
