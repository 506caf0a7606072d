WITH cells AS (
    SELECT patch_id, state, event_year,
           dense_rank() OVER (PARTITION BY state, event_year ORDER BY pixel_row) AS r,
           dense_rank() OVER (PARTITION BY state, event_year ORDER BY pixel_col) AS c
    FROM patches
    WHERE pixel_row IS NOT NULL AND pixel_col IS NOT NULL
)
SELECT a.patch_id AS src_patch_id, b.patch_id AS dst_patch_id, state, event_year
FROM cells a JOIN cells b USING (state, event_year)
WHERE greatest(abs(a.r - b.r), abs(a.c - b.c)) = 1
