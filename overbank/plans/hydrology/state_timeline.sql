SELECT state, date, avg(rainfall_mm) AS rainfall_mm, max(is_flood_event) AS is_flood_event
FROM daily_dataset
GROUP BY ALL
