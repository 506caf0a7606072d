SELECT *
FROM (SELECT avg((COLUMNS(*) IS NULL)::INT) FROM daily_dataset)
UNPIVOT INCLUDE NULLS (missing_fraction FOR column_name IN (COLUMNS(*)))
