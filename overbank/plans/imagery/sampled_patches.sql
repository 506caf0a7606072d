WITH kept AS (
    SELECT *, flood_fraction = 0 AND count(*) FILTER (flood_fraction = 0) OVER (
               PARTITION BY area_id, event_year ORDER BY window_index) % 5 = 0 AS is_empty_kept
    FROM patch_windows
    QUALIFY flood_fraction >= 0.01 OR is_empty_kept
)
SELECT * EXCLUDE (window_index, number), number // 1500 AS chunk_id, (number % 1500)::INT AS local_patch
FROM (SELECT *, row_number() OVER (PARTITION BY area_id, event_year ORDER BY window_index) - 1 AS number FROM kept)
