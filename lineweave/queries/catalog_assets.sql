WITH names AS (
    SELECT origin, arg_min(coalesce(name, ''), hit_id) AS resource_name
    FROM resource_hits
    WHERE origin <> '' AND NOT contains(lower(resource_type), 'reference')
    GROUP BY origin
), hits AS (
    SELECT CASE WHEN list_contains(types, 'core.DataSet') THEN 'dataset'
                WHEN list_contains(types, 'core.DataElement') THEN 'element' END AS kind,
           external_id, name,
           coalesce(array_to_string(string_split(location, '/')[3:], '/'), '') AS raw_path
    FROM asset_hits
    WHERE element_type = 'OBJECT'
      AND NOT ends_with(external_id, '~core.DataSet') AND NOT ends_with(external_id, '~core.DataElement')
)
SELECT DISTINCT kind, external_id AS reference_id, name,
       coalesce(replace(raw_path, origin, resource_name), raw_path) AS path
FROM hits LEFT JOIN names ON origin = split_part(raw_path, '/', 1)
WHERE kind IS NOT NULL
