WITH steps AS (
    SELECT state, year, unnest(range(30))::INT AS step
    FROM (SELECT DISTINCT state, year(date)::INT AS year FROM state_daily_hydrology)
)
SELECT state, year, step, date,
       coalesce(rain_mean, 0) AS rain_mean, coalesce(rain_sum, 0) AS rain_sum,
       coalesce(river_mean, 0) AS river_mean, coalesce(river_max, 0) AS river_max
FROM (SELECT *, make_date(year, 8, 2 + step) AS date FROM steps)
LEFT JOIN state_daily_hydrology USING (state, date)
