SELECT area_id, event_year, sensor, stage, count(*) AS scene_count, any_value(file_name) AS selected_file
FROM scene_stages LEFT JOIN representative_scenes USING (area_id, event_year, sensor, stage)
GROUP BY ALL
