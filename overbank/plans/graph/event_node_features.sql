WITH hydrology AS (
    SELECT patch_id, unnest(range(52, 72))::INT AS feature_index, unnest([
        rain_pre30_mean, rain_pre30_sum, rain_event_mean, rain_event_sum, rain_event_max, rain_post30_mean,
        rain_post30_sum, rain_district_event_sum_mean, rain_district_event_sum_max, rain_rows,
        river_pre30_mean, river_pre30_max, river_event_mean, river_event_max, river_post30_mean, river_post30_max,
        river_station_event_max_mean, river_station_event_max_max, river_event_station_count, river_rows]) AS value
    FROM patches
    LEFT JOIN (FROM event_hydrology SEMI JOIN last_listed_events USING (event_id)) USING (state, event_year)
)
SELECT patch_id, feature_index, raw_value FROM graph_node_features WHERE feature_index < 52
UNION ALL
SELECT patch_id, feature_index, coalesce(value, 0) FROM hydrology
