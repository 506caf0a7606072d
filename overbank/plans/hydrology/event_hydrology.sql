SELECT * FROM rain_event_features JOIN river_event_features USING (event_id, state, event_year)
