-- The scenes behind each layer in two modes, with the radar scene that sets the grid and any problem.
WITH staged AS (
    SELECT area_id, event_year, sensor || '_' || stage AS layer, scene_id,
           CASE stage WHEN 'pre' THEN days_before WHEN 'flood' THEN -overlap_days ELSE days_after END AS remoteness
    FROM scene_stages
    WHERE event_year IS NOT NULL AND stage IN ('pre', 'flood', 'post')
), elevation AS (
    SELECT DISTINCT area_id, c.event_year, 'dem' AS layer, s.scene_id, 0
    FROM staged c JOIN scenes s USING (area_id)
    WHERE s.sensor = 'dem'
), checked AS (
    SELECT mode, c.*, s.state, s.sensor, s.height, s.width, s.crs,
           CASE WHEN tiles IS NULL THEN 'unreadable'
                WHEN band_count < CASE sensor WHEN 's1' THEN 2 WHEN 's2' THEN 4 END THEN 'too_few_bands' END AS flaw,
           CASE WHEN mode = 'composite' THEN 0 WHEN flaw IS NULL THEN -coverage ELSE remoteness END AS preference
    FROM (FROM staged UNION ALL FROM elevation) c JOIN scenes s USING (scene_id)
    LEFT JOIN (SELECT scene_id, count(*) AS tiles FROM scene_tiles GROUP BY ALL) USING (scene_id)
    LEFT JOIN scene_valid_coverage USING (scene_id), (VALUES ('best_coverage'), ('composite')) modes(mode)
), grids AS (
    SELECT * FROM checked
    WHERE sensor = 's1' AND flaw IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY mode, area_id, event_year
        ORDER BY list_position(['s1_pre', 's1_flood', 's1_post'], layer), preference, scene_id) = 1
)
SELECT mode, area_id, event_year, c.state, c.sensor, c.layer, c.scene_id, g.scene_id AS grid_scene_id,
       CASE WHEN c.flaw IS NOT NULL THEN c.flaw
            WHEN g.scene_id IS NULL THEN 'no_radar_grid'
            WHEN c.crs <> g.crs THEN 'other_crs'
            WHEN c.sensor = 's1' AND (c.height <> g.height OR c.width <> g.width) THEN 'other_size' END AS problem
FROM checked c LEFT JOIN grids g USING (mode, area_id, event_year)
QUALIFY (mode = 'composite' AND c.layer <> 'dem') OR row_number() OVER (
    PARTITION BY mode, area_id, event_year, c.layer
    ORDER BY problem IS NOT NULL, c.flaw IS NOT NULL, c.preference, c.scene_id) = 1
