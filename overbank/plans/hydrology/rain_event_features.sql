WITH phased AS (
    SELECT event_id, state, event_year, district, year(date) = event_year AS in_year,
           if(date >= start_date - 30 AND date < start_date, rainfall_mm, NULL) AS pre,
           if(date BETWEEN start_date AND end_date, rainfall_mm, NULL) AS during,
           if(date > end_date AND date <= end_date + 30, rainfall_mm, NULL) AS post
    FROM flood_events LEFT JOIN rain_clean_readings USING (state)
), districts AS (
    SELECT event_id, state, event_year, avg(total) AS rain_district_event_sum_mean, max(total) AS rain_district_event_sum_max
    FROM (SELECT event_id, state, event_year, district, sum(during) AS total FROM phased WHERE district IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), overall AS (
    SELECT event_id, state, event_year, avg(pre) AS rain_pre30_mean, sum(pre) AS rain_pre30_sum,
           avg(during) AS rain_event_mean, sum(during) AS rain_event_sum, max(during) AS rain_event_max,
           avg(post) AS rain_post30_mean, sum(post) AS rain_post30_sum, count(*) FILTER (in_year) AS rain_rows
    FROM phased GROUP BY ALL
)
SELECT event_id, state, event_year, coalesce(COLUMNS('^rain_'), 0)
FROM overall LEFT JOIN districts USING (event_id, state, event_year)
