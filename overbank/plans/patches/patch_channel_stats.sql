WITH layers AS (
    SELECT patch_id, layer, pixels, area, CASE layer[:2] WHEN 's1' THEN 4 WHEN 's2' THEN 10 ELSE 1 END AS channels
    FROM (SELECT *, len(dem) AS area FROM patches)
    UNPIVOT INCLUDE NULLS (pixels FOR layer IN (s1_pre, s1_flood, s1_post, s2_pre, s2_flood, s2_post, dem))
), cells AS (
    SELECT patch_id, layer, (i // area)::INT AS channel, i, coalesce(value, 0)::DOUBLE AS value
    FROM (SELECT patch_id, layer, area, unnest(range(channels * area)) AS i, unnest(pixels) AS value FROM layers)
), changes AS (
    SELECT patch_id, layer[:2] || '_change' AS change, channel, i, sum(if(layer LIKE '%pre', -value, value))
    FROM cells
    WHERE layer LIKE '%pre' OR layer LIKE '%flood'
    GROUP BY ALL
)
SELECT patch_id, layer, channel, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM (FROM cells UNION ALL FROM changes)
GROUP BY ALL
