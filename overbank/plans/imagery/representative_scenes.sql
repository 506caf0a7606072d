SELECT s.area_id, s.event_year, s.sensor, stage, scene_id, file_name
FROM scene_stages s JOIN scenes USING (scene_id)
WHERE s.event_year IS NOT NULL AND stage IN ('pre', 'flood', 'post')
QUALIFY row_number() OVER (
    PARTITION BY s.area_id, s.event_year, s.sensor, stage
    ORDER BY CASE stage WHEN 'pre' THEN days_before WHEN 'flood' THEN -overlap_days ELSE days_after END, scene_id) = 1
