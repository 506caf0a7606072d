SELECT state,
       avg(rainfall_mm) FILTER (is_flood_event = 0) AS non_event_rainfall_mm,
       avg(rainfall_mm) FILTER (is_flood_event = 1) AS event_rainfall_mm
FROM daily_dataset
GROUP BY ALL
