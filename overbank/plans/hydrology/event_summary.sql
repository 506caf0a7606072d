SELECT state, is_flood_event, count(*) AS "rows", avg(rainfall_mm) AS rainfall_mean,
       quantile_cont(rainfall_mm, 0.95) AS rainfall_p95, avg(river_daily_mean) AS river_mean
FROM daily_dataset
GROUP BY ALL
