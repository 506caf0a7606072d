WITH best AS (
    SELECT area_id, event_year, sensor, stage, scene_id, coverage
    FROM scene_stages JOIN scene_valid_coverage USING (scene_id)
    WHERE coverage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, event_year, sensor, stage ORDER BY coverage DESC, scene_id) = 1
)
SELECT r.area_id, r.event_year, r.sensor, r.stage, s.scene_id, s.file_name, coalesce(coverage, 0) AS coverage
FROM representative_scenes r
LEFT JOIN best USING (area_id, event_year, sensor, stage)
JOIN scenes s ON s.scene_id = coalesce(best.scene_id, r.scene_id)
