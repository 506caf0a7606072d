WITH lines AS (
    SELECT regexp_replace(COLUMNS(['state_name', 'district', 'obs_date', 'avg_rainfall']),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM rain_readings
)
SELECT s.state,
       nullif(upper(district), '') AS district,
       TRY_CAST(obs_date AS DATE) AS date,
       TRY_CAST(avg_rainfall AS DOUBLE) AS rainfall_mm
FROM lines
JOIN states s ON replace(lower(state_name), '_', ' ') IN (lower(s.state), replace(lower(s.state), ' ', ''))
WHERE regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND date >= DATE '0001-01-01'
  AND regexp_full_match(avg_rainfall, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(rainfall_mm)
