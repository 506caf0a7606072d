SELECT *, 1 / sqrt(count(*) OVER (PARTITION BY src_patch_id) * count(*) OVER (PARTITION BY dst_patch_id)) AS weight
FROM (SELECT src_patch_id, dst_patch_id FROM grid_edges UNION ALL SELECT patch_id, patch_id FROM patches)
