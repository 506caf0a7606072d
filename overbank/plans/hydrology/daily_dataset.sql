WITH labelled AS (
    SELECT r.*, g.* EXCLUDE (state, district, date),
           coalesce(g.river_measure_type = 'river_discharge_m3s', false)::INT AS river_is_discharge,
           (e.event_id IS NOT NULL)::INT AS is_flood_event,
           e.event_year, e.start_date AS event_start, e.end_date AS event_end
    FROM daily_rainfall r
    LEFT JOIN daily_river g ON g.state = r.state AND g.district IS NOT DISTINCT FROM r.district AND g.date = r.date
    LEFT JOIN flood_events e ON e.state = r.state AND r.date BETWEEN e.start_date AND e.end_date
    QUALIFY row_number() OVER (
        PARTITION BY r.state, r.district, r.date, g.river_measure_type ORDER BY e.event_id DESC) = 1
)
SELECT *, year(date)::INT AS year, month(date)::INT AS month, dayofyear(date)::INT AS day_of_year,
       avg(rainfall_mm) OVER (history ROWS 2 PRECEDING) AS rainfall_roll3_mean,
       sum(rainfall_mm) OVER (history ROWS 2 PRECEDING) AS rainfall_roll3_sum,
       avg(rainfall_mm) OVER (history ROWS 6 PRECEDING) AS rainfall_roll7_mean,
       sum(rainfall_mm) OVER (history ROWS 6 PRECEDING) AS rainfall_roll7_sum,
       avg(rainfall_mm) OVER (history ROWS 13 PRECEDING) AS rainfall_roll14_mean,
       sum(rainfall_mm) OVER (history ROWS 13 PRECEDING) AS rainfall_roll14_sum,
       avg(river_daily_mean) OVER (history ROWS 2 PRECEDING) AS river_daily_mean_roll3_mean,
       avg(river_daily_max) OVER (history ROWS 2 PRECEDING) AS river_daily_max_roll3_mean,
       lag(rainfall_mm, 1) OVER history AS rainfall_lag1,
       lag(rainfall_mm, 3) OVER history AS rainfall_lag3,
       lag(rainfall_mm, 7) OVER history AS rainfall_lag7,
       lag(river_daily_mean) OVER history AS river_daily_mean_lag1,
       lag(river_daily_max) OVER history AS river_daily_max_lag1
FROM labelled
WINDOW history AS (PARTITION BY state, district ORDER BY date, river_measure_type)
