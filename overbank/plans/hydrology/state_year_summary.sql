SELECT state, year, count(*) AS "rows", sum(is_flood_event)::BIGINT AS flood_event_rows,
       count(DISTINCT district) AS districts, avg(rainfall_mm) AS avg_rainfall_mm,
       max(rainfall_mm) AS max_rainfall_mm, avg(river_daily_mean) AS avg_river_daily_mean
FROM daily_dataset
GROUP BY ALL
