WITH branches AS (
    SELECT patch_id, 'pre' AS branch, s1_pre AS radar, s2_pre AS optical, dem FROM patches
    UNION ALL
    SELECT patch_id, 'flood', s1_flood, s2_flood, dem FROM patches
), pixels AS (
    SELECT patch_id, branch, (i - 1)::INT AS pixel_index,
           radar[i] AS vv, radar[n + i] AS vh, radar[2 * n + i] AS vv_minus_vh, radar[3 * n + i] AS vv_plus_vh,
           optical[i] AS blue, optical[n + i] AS green, optical[2 * n + i] AS red, optical[3 * n + i] AS nir,
           optical[4 * n + i] AS swir1, optical[5 * n + i] AS swir2, optical[6 * n + i] AS ndvi,
           optical[7 * n + i] AS ndwi, optical[8 * n + i] AS mndwi, optical[9 * n + i] AS ndbi, dem[i] AS elevation
    FROM (SELECT *, len(dem) AS n, generate_subscripts(dem, 1) AS i FROM branches)
)
SELECT patch_id, branch, pixel_index, coalesce(COLUMNS(* EXCLUDE (patch_id, branch, pixel_index)), 0)::DOUBLE
FROM pixels
