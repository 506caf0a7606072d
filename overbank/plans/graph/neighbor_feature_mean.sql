WITH incoming AS (
    SELECT dst_patch_id AS patch_id, feature_index, count(*) AS n, avg(scaled_value) AS mean
    FROM ranked_grid_edges JOIN graph_node_features f ON f.patch_id = src_patch_id
    GROUP BY dst_patch_id, feature_index
)
SELECT patch_id, feature_index, scaled_value AS own_value,
       coalesce(n, 0)::INT AS neighbor_count, coalesce(mean, 0) AS neighbor_mean
FROM graph_node_features LEFT JOIN incoming USING (patch_id, feature_index)
