SELECT event_id, state, event_year, start_date, end_date
FROM flood_events
QUALIFY row_number() OVER (PARTITION BY state, event_year ORDER BY event_id DESC) = 1
