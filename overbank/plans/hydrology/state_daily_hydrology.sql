SELECT *
FROM (SELECT state, date, avg(rainfall_mm) AS rain_mean, sum(rainfall_mm) AS rain_sum
      FROM rain_clean_readings GROUP BY ALL)
FULL JOIN (SELECT state, observed_at::DATE AS date, avg(river_value) AS river_mean, max(river_value) AS river_max
           FROM river_clean_readings GROUP BY ALL) USING (state, date)
