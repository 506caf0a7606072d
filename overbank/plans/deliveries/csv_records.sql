-- Every data line of every CSV file as a list of fields, beside its file's header.
WITH texts AS (
    SELECT file_path,
           [line FOR line IN regexp_split_to_array(ltrim(decode(file_bytes), chr(65279)), '[\r\n]')
            IF trim(line) <> ''] AS lines,
           list_filter(list_transform(regexp_split_to_array(ltrim(decode(file_bytes), chr(65279)), '\r\n?|\n'),
                                      lambda line, place: if(trim(line) <> '', place, NULL)),
                       lambda place: place IS NOT NULL) AS places
    FROM drive_files
    WHERE file_path LIKE '%.csv'
), records AS (
    SELECT file_path, places,
           [[nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] FOR line IN lines] AS records
    FROM texts
)
SELECT file_path, string_split(file_path, '/')[-1] AS file_name, records[1] AS header,
       unnest(records[2:]) AS fields, unnest(range(len(records) - 1))::INT AS line_no,
       unnest(places[2:]) - places[1] + 1 AS editor_line_no
FROM records
