WITH RECURSIVE windows AS MATERIALIZED (FROM patch_windows), walk AS (
    SELECT DISTINCT area_id, event_year, 0::BIGINT AS window_index, 0::BIGINT AS kept_before FROM windows
    UNION ALL
    SELECT area_id, event_year, window_index + 1,
           kept_before + (flood_fraction >= 0.01 OR (flood_fraction = 0 AND kept_before % 5 = 0))::INT
    FROM walk JOIN windows USING (area_id, event_year, window_index)
)
SELECT * EXCLUDE (window_index, kept_before), flood_fraction = 0 AND kept_before % 5 = 0 AS is_empty_kept,
       kept_before // 2000 AS chunk_id, (kept_before % 2000)::INT AS local_patch
FROM walk JOIN windows USING (area_id, event_year, window_index)
WHERE flood_fraction >= 0.01 OR is_empty_kept
