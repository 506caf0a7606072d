WITH lines AS (
    SELECT station, measure_name,
           regexp_replace(COLUMNS(['state_name', 'district', 'acquisition_time', 'measure_value']),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM river_readings
)
SELECT s.state,
       nullif(upper(district), '') AS district,
       station,
       try_strptime(acquisition_time, '%d-%m-%Y %H:%M') AS observed_at,
       CASE WHEN measure_name ILIKE '%river water level%' THEN 'river_level_m'
            WHEN measure_name ILIKE '%discharge%' THEN 'river_discharge_m3s' END AS river_measure_type,
       TRY_CAST(measure_value AS DOUBLE) AS river_value
FROM lines
JOIN states s ON replace(lower(state_name), '_', ' ') IN (lower(s.state), replace(lower(s.state), ' ', ''))
WHERE regexp_full_match(acquisition_time, '\d\d?-\d\d?-\d{4} ([01]?\d|2[0-3]):[0-5]?\d')
  AND observed_at >= DATE '0001-01-01' AND river_measure_type IS NOT NULL
  AND regexp_full_match(measure_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(river_value)
