-- The trimmed lines of all exports whose recognised date column holds a valid date, or that have none.
WITH trimmed AS (
    SELECT file_path, if(contains(file_name, 'Riverlevel'), 'river', 'rain') AS kind,
           [regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FOR name IN header] AS names,
           [regexp_replace(field, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FOR field IN fields] AS texts
    FROM csv_records
    WHERE regexp_full_match(file_path, '[^/]+/data/[^/]+')
), recognised AS (
    SELECT *, coalesce(
               [name FOR name IN ['Date', 'date', 'Data Acquisition Time', 'data acquisition time', 'datetime', 'Time']
                IF list_contains(names, name)][1],
               [name FOR name IN names IF name ILIKE '%date%' OR name ILIKE '%time%'][1]) AS date_column
    FROM trimmed
)
SELECT file_path, kind, names, date_column,
       [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
        FOR text IN texts] AS numbers,
       CASE WHEN kind = 'rain' AND regexp_full_match(moment, '\d{4}-\d\d-\d\d') THEN TRY_CAST(moment AS DATE)
            WHEN kind = 'river' AND regexp_full_match(moment, '\d\d?-\d\d?-\d{4} ([01]?\d|2[0-3]):[0-5]?\d')
            THEN try_strptime(moment, '%d-%m-%Y %H:%M')::DATE END AS date
FROM (SELECT *, texts[list_position(names, date_column)] AS moment FROM recognised)
WHERE date IS NOT NULL OR date_column IS NULL
