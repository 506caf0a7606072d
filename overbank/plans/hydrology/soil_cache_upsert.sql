SELECT state, date, soil_moisture_0_7cm, soil_moisture_7_28cm, soil_source
FROM (
    SELECT f.*, r.fetched_at FROM soil_response_flatten f JOIN soil_responses r USING (response_id)
    UNION ALL BY NAME
    SELECT *, obs_date AS date FROM soil_cache
)
QUALIFY row_number() OVER (
    PARTITION BY state, date ORDER BY fetched_at DESC NULLS LAST, response_id DESC, entry_no DESC, line_id DESC) = 1
