SELECT *
FROM (SELECT state, year(date)::INT AS year, avg(rainfall_mm) AS rain_mean, max(rainfall_mm) AS rain_max,
             min(rainfall_mm) AS rain_min, stddev_samp(rainfall_mm) AS rain_std
      FROM rain_clean_readings GROUP BY ALL)
FULL JOIN (SELECT state, year(observed_at)::INT AS year, avg(river_value) AS river_mean, max(river_value) AS river_max,
                  min(river_value) AS river_min, stddev_samp(river_value) AS river_std
           FROM river_clean_readings GROUP BY ALL) USING (state, year)
