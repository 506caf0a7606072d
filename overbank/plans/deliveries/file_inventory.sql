SELECT file_path,
       coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
       string_split(file_path, '/')[-1] AS file_name,
       if(contains(file_name, '.'), lower(string_split(file_name, '.')[-1]), NULL) AS extension,
       octet_length(file_bytes) AS size_bytes,
       round(size_bytes * 0.000001, 2)::DOUBLE AS size_mb,
       modified_at
FROM drive_files
