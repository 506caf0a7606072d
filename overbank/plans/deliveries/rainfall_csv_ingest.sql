WITH raw AS (
    SELECT file_path, fields[list_position(header, 'State')] AS state_name,
           fields[list_position(header, 'District')] AS district, fields[list_position(header, 'Date')] AS obs_date,
           fields[list_position(header, 'Avg_rainfall')] AS amount
    FROM csv_records
    WHERE regexp_full_match(file_path, '[^/]+/data/[^/]+') AND NOT contains(file_name, 'Riverlevel')
      AND EXISTS (SELECT 1 FROM states WHERE starts_with(lower(file_name), lower(replace(state, ' ', '')) || '_'))
      AND list_has_all(header, ['State', 'District', 'Date', 'Avg_rainfall'])
), lines AS (
    SELECT file_path, regexp_replace(COLUMNS(* EXCLUDE file_path), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM raw
)
SELECT file_path, s.state, nullif(upper(district), '') AS district,
       TRY_CAST(obs_date AS DATE) AS date, TRY_CAST(amount AS DOUBLE) AS rainfall_mm
FROM lines
JOIN states s ON replace(lower(state_name), '_', ' ') IN (lower(s.state), replace(lower(s.state), ' ', ''))
WHERE regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND date >= DATE '0001-01-01'
  AND regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(rainfall_mm)
