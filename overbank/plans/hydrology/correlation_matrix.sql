WITH cells AS MATERIALIZED (
    SELECT line, name, value
    FROM (SELECT row_number() OVER () AS line, is_flood_event::DOUBLE AS is_flood_event, rainfall_mm,
                 rainfall_roll3_sum, rainfall_roll7_sum, river_daily_mean, river_daily_max
          FROM daily_dataset)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE line)))
)
SELECT a.name AS column_a, b.name AS column_b, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (line)
GROUP BY ALL
