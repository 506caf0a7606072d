-- The dimensions of every array file in format 1.0; null if its header or its data is incomplete.
WITH sized AS (
    SELECT file_path, file_bytes,
           TRY_CAST('0x' || hex(file_bytes[10:10]) || hex(file_bytes[9:9]) AS INT) AS header_bytes
    FROM drive_files
    WHERE file_path LIKE '%.npy'
), headers AS (
    SELECT file_path, octet_length(file_bytes) - 10 - header_bytes AS data_bytes,
           if(file_bytes[1:8] = '\x93NUMPY\x01\x00'::BLOB AND data_bytes >= 0,
              regexp_extract(replace(file_bytes[11:10 + header_bytes]::VARCHAR, '\x27', ''),
                             '^\{descr: [<|][a-z](\d+), fortran_order: \w+, shape: \(([\d, ]*)\), \}',
                             ['element_bytes', 'shape']), NULL) AS header
    FROM sized
), declared AS (
    SELECT file_path, data_bytes, TRY_CAST(header.element_bytes AS INT) AS element_bytes,
           regexp_extract_all(header.shape, '\d+')::BIGINT[] AS shape
    FROM headers
)
SELECT file_path, folder, file_name,
       CASE WHEN element_bytes IS NULL THEN 'no complete array header'
            WHEN data_bytes < element_bytes * coalesce(list_product(shape), 1) THEN 'the data is cut off'
       END AS read_error,
       if(read_error IS NULL, shape, NULL) AS dims
FROM declared JOIN file_inventory USING (file_path)
