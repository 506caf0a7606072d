SELECT e.*, end_date - start_date + 1 AS event_days, count(DISTINCT date) AS covered_days, count(date) AS "rows"
FROM flood_events e LEFT JOIN daily_dataset d ON d.state = e.state AND date BETWEEN start_date AND end_date
GROUP BY ALL
