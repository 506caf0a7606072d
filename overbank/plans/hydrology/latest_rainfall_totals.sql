SELECT state, district, max(date) AS latest_date, max_by(rainfall_mm, date) AS rainfall_mm,
       sum(rainfall_mm) FILTER (age <= 3) AS rainfall_roll3_sum,
       sum(rainfall_mm) FILTER (age <= 7) AS rainfall_roll7_sum,
       sum(rainfall_mm) AS rainfall_roll14_sum, count(*)::INT AS days_used
FROM (SELECT *, row_number() OVER (PARTITION BY state, district ORDER BY date DESC) AS age FROM daily_rainfall)
WHERE age <= 14
GROUP BY state, district
