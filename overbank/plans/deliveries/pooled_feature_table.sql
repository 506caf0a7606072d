WITH headers AS (
    SELECT t.*, string_split(regexp_extract(ltrim(decode(file_bytes), chr(65279)), '[^\r\n]+'), ',') AS names
    FROM newest_feature_tables t
    JOIN (SELECT file_path, file_bytes FROM drive_files WHERE file_path LIKE '%.csv' OFFSET 0) USING (file_path)
), usable AS (
    SELECT * FROM headers WHERE list_has_all(names, ['year', 'is_flood'])
), cells AS (
    SELECT drive, state, state_id, editor_line_no AS line_no,
           TRY_CAST(fields[list_position(header, 'year')] AS DOUBLE) AS year,
           TRY_CAST(replace(replace(lower(fields[list_position(header, 'is_flood')]), 'true', '1'), 'false', '0')
                    AS DOUBLE) AS is_flood,
           unnest(header) AS feature, lower(trim(unnest(fields[:len(header)]))) AS text
    FROM usable JOIN csv_records USING (file_path)
), numbers AS (
    SELECT * EXCLUDE text REPLACE (year::INT AS year, is_flood::INT AS is_flood),
           CASE WHEN text IS NULL OR text IN ('', 'na', 'n/a', 'nan', 'null', 'inf', '-inf', '+inf', 'false') THEN 0
                WHEN text = 'true' THEN 1 ELSE TRY_CAST(text AS DOUBLE) END AS value
    FROM cells c
    WHERE c.year % 1 = 0 AND c.is_flood IN (0, 1)
      AND feature NOT IN ('state', 'year', 'chunk_id', 'local_patch', 'is_flood',
                          'label_flood_fraction', 'flood_fraction', 'is_empty_kept')
      AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.drive = c.drive AND NOT list_contains(u.names, c.feature))
)
SELECT * FROM numbers
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY drive, feature)
