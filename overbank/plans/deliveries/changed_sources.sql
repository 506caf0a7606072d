SELECT file_path,
       CASE WHEN o.size_bytes IS NULL THEN 'added'
            WHEN n.size_bytes IS NULL THEN 'removed' ELSE 'modified' END AS change_kind,
       o.size_bytes AS old_size_bytes, n.size_bytes AS new_size_bytes,
       o.modified_at AS old_modified_at, n.modified_at AS new_modified_at
FROM source_manifest o FULL JOIN file_inventory n USING (file_path)
WHERE o.size_bytes IS DISTINCT FROM n.size_bytes OR o.modified_at IS DISTINCT FROM n.modified_at
