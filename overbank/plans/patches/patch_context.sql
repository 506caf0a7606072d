-- The aligned patch table without its 228 statistics, which patch_channel_stats defines.
SELECT patch_id, state, event_year, chunk_id, local_patch, pixel_row, pixel_col,
       pred_flood_fraction, list_avg(flood_mask) AS label_flood_fraction,
       (pred_flood_fraction >= 0.02)::INT AS is_flood, coalesce(COLUMNS('^(?:rain|river)_'), 0)
FROM patches
JOIN (SELECT patch_id, avg(probability) AS pred_flood_fraction FROM patch_mask_inference GROUP BY ALL) USING (patch_id)
LEFT JOIN (SELECT *, year AS event_year FROM yearly_hydrology_stats) USING (state, event_year)
