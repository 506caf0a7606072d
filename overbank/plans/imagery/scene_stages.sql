WITH named AS (
    SELECT *, regexp_extract(file_name, '([A-Za-z]+)_(\d\d?)_to_([A-Za-z]+)_(\d\d?)', ['m1', 'd1', 'm2', 'd2']) AS part,
           [lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)] AS months,
           list_position(months, lower(part['m1'])) AS m1, list_position(months, lower(part['m2'])) AS m2,
           TRY_CAST(event_year || '-' || m1 || '-' || part['d1'] AS DATE) AS first_day,
           TRY_CAST((event_year + (m2 < m1)::INT) || '-' || m2 || '-' || part['d2'] AS DATE) AS last_day
    FROM scenes
    WHERE sensor IN ('s1', 's2')
), dated AS (
    SELECT *, if(last_day IS NULL, NULL, first_day) AS window_start, if(first_day IS NULL, NULL, last_day) AS window_end
    FROM named LEFT JOIN last_listed_events USING (state, event_year)
)
SELECT scene_id, area_id, event_year, sensor,
       CASE WHEN file_name ILIKE '%pre%' THEN 'pre'
            WHEN file_name ILIKE '%flood%' AND file_name NOT ILIKE '%window%' THEN 'flood'
            WHEN file_name ILIKE '%post%' THEN 'post'
            WHEN event_year IS NULL THEN 'window'
            WHEN window_start IS NULL THEN 'unknown'
            WHEN start_date IS NULL THEN 'window'
            WHEN window_end <= start_date THEN 'pre'
            WHEN window_start >= end_date THEN 'post'
            ELSE 'flood' END AS stage,
       window_start, window_end,
       if(window_start IS NULL OR start_date IS NULL, 0,
          greatest(least(window_end, end_date) - greatest(window_start, start_date), 0))::INT AS overlap_days,
       coalesce(abs(start_date - window_end), 1000000000)::INT AS days_before,
       coalesce(abs(window_start - end_date), 1000000000)::INT AS days_after
FROM dated
