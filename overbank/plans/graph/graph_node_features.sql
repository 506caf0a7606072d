WITH cells AS (
    SELECT patch_id, channel, unnest(range(4)) AS statistic,
           unnest([mean_value, std_value, min_value, max_value]) AS raw_value,
           list_position(['s1_pre', 's1_flood', 's1_change', 'dem', 's2_pre', 's2_flood', 's2_change'], layer) AS block
    FROM patch_channel_stats
), numbered AS (
    SELECT patch_id, state, raw_value,
           (row_number() OVER (PARTITION BY patch_id ORDER BY block, statistic, channel) - 1)::INT AS feature_index
    FROM cells JOIN patches USING (patch_id)
    WHERE block IS NOT NULL
)
SELECT patch_id, feature_index, raw_value,
       if(max(raw_value) OVER alike = min(raw_value) OVER alike, 0,
          (raw_value - avg(raw_value) OVER alike) / stddev_pop(raw_value) OVER alike) AS scaled_value
FROM numbered
WINDOW alike AS (PARTITION BY state, feature_index)
