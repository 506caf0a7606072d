SELECT state, district, observed_at::DATE AS date, river_measure_type,
       avg(river_value) AS river_daily_mean, max(river_value) AS river_daily_max,
       min(river_value) AS river_daily_min, count(*) AS river_obs_count
FROM river_clean_readings
GROUP BY ALL
