SELECT state, event_year, chunk_id, count(*) AS patch_count, 'saved' AS status
FROM patches
GROUP BY ALL
