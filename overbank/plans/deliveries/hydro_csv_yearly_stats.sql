WITH dated AS (
    SELECT *, if(date_column IS NULL, numbers[coalesce(list_position(names, 'year'), list_position(names, 'Year'))],
                 year(date)) AS stated_year
    FROM dated_export_lines
)
SELECT file_path, kind, stated_year::INT AS year, column_name,
       avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min, stddev_samp(value) AS value_std
FROM (SELECT *, unnest(names) AS column_name, unnest(numbers[:len(names)]) AS value FROM dated)
WHERE isfinite(value) AND stated_year % 1 = 0
GROUP BY ALL
