SELECT split_part(file_path, '/', 1) AS drive, state, state_id, file_path, modified_at
FROM file_inventory JOIN states ON file_name = lower(state) || '_aligned_tabular_dataset.csv'
QUALIFY row_number() OVER (PARTITION BY drive, state ORDER BY modified_at DESC, file_path) = 1
