WITH cells AS (SELECT patch_id, state, event_year, pixel_row // 8 AS r, pixel_col // 8 AS c FROM patches)
SELECT a.patch_id AS src_patch_id, b.patch_id AS dst_patch_id, state, event_year
FROM cells a JOIN cells b USING (state, event_year)
WHERE abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1 AND (a.r <> b.r OR a.c <> b.c)
