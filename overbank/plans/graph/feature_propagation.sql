WITH first_hop AS (
    SELECT dst_patch_id AS patch_id, feature_index, sum(weight * scaled_value) AS hop1_value
    FROM normalized_adjacency JOIN graph_node_features f ON f.patch_id = src_patch_id
    GROUP BY dst_patch_id, feature_index
), second_hop AS (
    SELECT dst_patch_id AS patch_id, feature_index, sum(weight * hop1_value) AS hop2_value
    FROM normalized_adjacency JOIN first_hop f ON f.patch_id = src_patch_id
    GROUP BY dst_patch_id, feature_index
)
SELECT * FROM first_hop JOIN second_hop USING (patch_id, feature_index)
