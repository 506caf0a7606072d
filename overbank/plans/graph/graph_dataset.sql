SELECT state, min(global_node_id) AS start_node_id, max(global_node_id) + 1 AS end_node_id,
       count(*) AS nodes, sum(degree)::BIGINT AS edges,
       172 AS node_feature_dim, 0.01::DOUBLE AS flood_threshold, 30 AS sequence_length, 1 AS neighbor_radius
FROM combined_state_graph
GROUP BY state
