WITH nodes AS (
    SELECT patch_id, state, event_year AS year,
           row_number() OVER (PARTITION BY state ORDER BY event_year, chunk_id, local_patch) - 1 AS node_id,
           row_number() OVER (ORDER BY state, event_year, chunk_id, local_patch) - 1 AS global_node_id
    FROM patches
), years AS (
    SELECT state, year, row_number() OVER (ORDER BY state, year) - 1 AS sequence_index
    FROM monsoon_sequences WHERE step = 0
), outgoing AS (
    SELECT src_patch_id AS patch_id, count(*) AS degree, min(global_node_id) AS first_neighbor_id
    FROM ranked_grid_edges JOIN nodes ON nodes.patch_id = dst_patch_id
    GROUP BY src_patch_id
)
SELECT patch_id, state, node_id, global_node_id, sequence_index, coalesce(degree, 0)::INT AS degree, first_neighbor_id
FROM nodes LEFT JOIN years USING (state, year) LEFT JOIN outgoing USING (patch_id)
