SELECT state, district, date, avg(rainfall_mm) AS rainfall_mm
FROM rain_clean_readings
GROUP BY ALL
