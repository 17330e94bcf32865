WITH assets AS ({catalog_assets}), scopes AS (
    SELECT reference_id AS element_id, path AS element_path, string_split(path, '/') AS parts,
           unnest(range(len(string_split(path, '/')))) AS kept
    FROM assets
    WHERE kind = 'element'
)
SELECT element_id, element_path, reference_id AS dataset_id, path AS dataset_path,
       if(path IS NULL, NULL, len(parts) - kept)::int AS depth
FROM scopes LEFT JOIN (FROM assets WHERE kind = 'dataset') ON path = if(kept > 0, array_to_string(parts[:kept], '/'), NULL)
QUALIFY row_number() OVER (PARTITION BY element_id, element_path ORDER BY length(path) DESC NULLS LAST, dataset_id) = 1
