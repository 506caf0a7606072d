SELECT patch_id, state, event_year, chunk_id, local_patch, list_sum(flood_mask)::INT AS flooded_pixels
FROM patches
ORDER BY flooded_pixels DESC, patch_id
LIMIT 20
