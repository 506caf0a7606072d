SELECT file_path,
       CASE WHEN regexp_matches(folder, '(^|/)patches$') THEN 4
            WHEN file_name = 'DEM.npy' THEN 2 ELSE 3 END AS expected_rank,
       CASE WHEN dims IS NULL THEN 'unreadable' WHEN len(dims) <> expected_rank THEN 'wrong_rank'
            WHEN list_contains(dims, 0) THEN 'empty' ELSE 'ok' END AS status,
       array_to_string(dims, 'x') AS shape,
       CASE status WHEN 'wrong_rank' THEN len(dims) || ' dimensions, not ' || expected_rank
                   WHEN 'empty' THEN 'a dimension is 0' ELSE read_error END AS error_text
FROM array_shapes
