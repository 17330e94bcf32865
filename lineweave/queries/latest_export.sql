SELECT workspace, file_id, file_name, modified_at, count(*) OVER (PARTITION BY workspace) AS candidate_count
FROM export_files
WHERE ends_with(file_name, '.xlsx') OR ends_with(file_name, '.zip')
QUALIFY row_number() OVER (
    PARTITION BY workspace ORDER BY modified_at DESC, ends_with(file_name, '.xlsx') DESC, file_id
) = 1
