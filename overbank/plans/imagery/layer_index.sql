SELECT area_id, event_year, layer, scene_id, coalesce(problem, 'saved') AS status
FROM planned_layers
WHERE mode = 'best_coverage'
