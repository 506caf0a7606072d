WITH candidates AS (
    SELECT folder, sensor, stage, file_path, NOT list_contains(dims, 0) AS usable,
           CASE WHEN file_name = sensor || '_' || stage || '_best_coverage.npy' THEN 1
                WHEN file_name = sensor || '_' || stage || '_composite.npy' THEN 2
                WHEN starts_with(file_name, sensor || '_' || stage || '_') THEN 3
                WHEN sensor = 's1' AND starts_with(file_name, stage || '_') THEN 4 END AS priority
    FROM array_shapes, unnest(['s1', 's2']) AS sensors(sensor), unnest(['pre', 'flood', 'post']) AS stages(stage)
    WHERE regexp_full_match(folder, '[^/]+/ready/[^/]+/[^/]+')
)
SELECT folder, sensor, stage, count(*)::INT AS candidates,
       first(file_path ORDER BY priority, file_path) FILTER (usable) AS file_path,
       min(priority) FILTER (usable) AS priority
FROM candidates
WHERE priority IS NOT NULL
GROUP BY folder, sensor, stage
