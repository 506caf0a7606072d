WITH measures AS (
    SELECT *, list_position([name ILIKE '%river water level%' FOR name IN header], true) AS level_at,
              list_position([name ILIKE '%discharge%' FOR name IN header], true) AS discharge_at
    FROM csv_records
    WHERE regexp_full_match(file_path, '[^/]+/data/[^/]*_Riverlevel\.csv')
      AND list_has_all(header, ['State', 'District', 'Data Acquisition Time'])
), raw AS (
    SELECT file_path, fields[list_position(header, 'Station')] AS station,
           if(level_at IS NULL, 'river_discharge_m3s', 'river_level_m') AS river_measure_type,
           fields[list_position(header, 'State')] AS state_name, fields[list_position(header, 'District')] AS district,
           fields[list_position(header, 'Data Acquisition Time')] AS moment,
           fields[coalesce(level_at, discharge_at)] AS amount
    FROM measures
), lines AS (
    SELECT file_path, station, river_measure_type,
           regexp_replace(COLUMNS(['state_name', 'district', 'moment', 'amount']),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM raw
)
SELECT file_path, s.state, nullif(upper(district), '') AS district, station,
       try_strptime(moment, '%d-%m-%Y %H:%M') AS observed_at,
       river_measure_type, TRY_CAST(amount AS DOUBLE) AS river_value
FROM lines
JOIN states s ON replace(lower(state_name), '_', ' ') IN (lower(s.state), replace(lower(s.state), ' ', ''))
WHERE regexp_full_match(moment, '\d\d?-\d\d?-\d{4} ([01]?\d|2[0-3]):[0-5]?\d') AND observed_at >= DATE '0001-01-01'
  AND regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(river_value)
