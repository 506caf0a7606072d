WITH days AS (
    SELECT state, year, is_flood_event,
           if(count(DISTINCT is_flood_event) FILTER (year >= 2023) OVER () = 2, 2023, 2022) AS first_held_out
    FROM daily_dataset
)
SELECT if(year >= first_held_out, 'validation', 'train') AS split_name, state,
       count(*) AS "rows", sum(is_flood_event)::BIGINT AS flood_rows, avg(is_flood_event) AS flood_rate,
       'years from ' || first_held_out AS strategy
FROM days
GROUP BY ALL
