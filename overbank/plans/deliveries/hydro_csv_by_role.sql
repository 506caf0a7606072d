WITH recognised AS (
    SELECT *, if(kind = 'rain',
                 coalesce([name FOR name IN ['Avg_rainfall', 'rainfall_mm', 'Rainfall', 'rainfall', 'avg_rainfall']
                           IF list_contains(names, name)][1],
                          [name FOR name IN names IF name ILIKE '%rain%'][1]),
                 coalesce([name FOR name IN names IF regexp_matches(name, '(?i)water level|river_level')][1],
                          [name FOR name IN names IF name ILIKE '%discharge%'][1])) AS value_column
    FROM dated_export_lines
)
SELECT file_path, date, kind, date_column, value_column,
       count(*) AS reading_count, avg(value) AS value_mean, sum(value) AS value_sum, max(value) AS value_max
FROM (SELECT *, numbers[list_position(names, value_column)] AS value FROM recognised WHERE value_column IS NOT NULL)
WHERE isfinite(value) AND date IS NOT NULL
GROUP BY ALL
