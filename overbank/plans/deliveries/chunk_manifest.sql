WITH folders AS (
    SELECT DISTINCT regexp_extract(file_path, '^((?:.*/)?patches)/', 1) AS folder
    FROM drive_files WHERE regexp_matches(file_path, '(^|/)patches/')
), needed AS (
    SELECT folder, regexp_extract(file_name, '\d+') AS digits, unnest(range(8)) AS position,
           unnest(['X_s1_pre', 'X_s1_flood', 'X_s1_post', 'X_s2_pre', 'X_s2_flood', 'X_s2_post', 'X_dem', 'y_mask'])
               AS layer
    FROM folders JOIN file_inventory USING (folder)
    WHERE regexp_full_match(file_name, 'y_mask_\d+\.npy')
), chunks AS (
    SELECT folder, digits::BIGINT AS chunk_id,
           string_agg(layer, ',' ORDER BY position) FILTER (status IS NULL) AS missing,
           string_agg(layer, ',' ORDER BY position) FILTER (status <> 'ok') AS bad,
           list(DISTINCT split_part(shape, 'x', 1)) AS lengths
    FROM needed LEFT JOIN array_file_probe ON file_path = folder || '/' || layer || '_' || digits || '.npy'
    GROUP BY ALL
)
SELECT folder, chunk_id,
       CASE WHEN chunk_id IS NULL THEN 'no_chunks' WHEN missing IS NOT NULL THEN 'missing_layer'
            WHEN bad IS NOT NULL THEN 'bad_array' WHEN len(lengths) > 1 THEN 'count_mismatch'
            ELSE 'valid' END AS status,
       coalesce(missing, bad) AS bad_layers,
       if(status = 'valid', lengths[1]::BIGINT, NULL) AS patch_count
FROM folders LEFT JOIN chunks USING (folder)
