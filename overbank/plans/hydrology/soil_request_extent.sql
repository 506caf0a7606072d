SELECT state, latitude, longitude, min(date)::VARCHAR AS start_date, max(date)::VARCHAR AS end_date
FROM rain_clean_readings JOIN states USING (state)
GROUP BY ALL
