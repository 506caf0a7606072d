WITH steps AS (SELECT *, unnest(range(90))::INT AS step FROM flood_events)
SELECT event_id, state, event_year AS year, step, date,
       coalesce(rain_mean, 0) AS rain_mean, coalesce(rain_sum, 0) AS rain_sum,
       coalesce(river_mean, 0) AS river_mean, coalesce(river_max, 0) AS river_max
FROM (SELECT *, start_date - 30 + step AS date FROM steps)
LEFT JOIN state_daily_hydrology USING (state, date)
