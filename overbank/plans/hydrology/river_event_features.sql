WITH phased AS (
    SELECT event_id, state, event_year, station, river_value,
           if(observed_at >= start_date - 30 AND observed_at < start_date, river_value, NULL) AS pre,
           if(observed_at BETWEEN start_date AND end_date + 1, river_value, NULL) AS during,
           if(observed_at > end_date AND observed_at <= end_date + 30, river_value, NULL) AS post
    FROM flood_events LEFT JOIN river_clean_readings USING (state)
), stations AS (
    SELECT event_id, state, event_year, avg(peak) AS river_station_event_max_mean, max(peak) AS river_station_event_max_max,
           count(peak) AS river_event_station_count
    FROM (SELECT event_id, state, event_year, station, max(during) AS peak FROM phased WHERE station IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), overall AS (
    SELECT event_id, state, event_year, avg(pre) AS river_pre30_mean, max(pre) AS river_pre30_max,
           avg(during) AS river_event_mean, max(during) AS river_event_max,
           avg(post) AS river_post30_mean, max(post) AS river_post30_max, count(river_value) AS river_rows
    FROM phased GROUP BY ALL
)
SELECT event_id, state, event_year, coalesce(COLUMNS('^river_'), 0)
FROM overall LEFT JOIN stations USING (event_id, state, event_year)
