SELECT is_flood_event, count(*) AS "rows", count(*) / sum(count(*)) OVER () AS fraction
FROM daily_dataset
GROUP BY is_flood_event
