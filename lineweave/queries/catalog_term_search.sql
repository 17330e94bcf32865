SELECT 'resources' AS search, hit_id, external_id, name, origin FROM asset_hits WHERE class_type = 'core.Resource'
UNION
SELECT 'assets', hit_id, external_id, name, origin
FROM asset_hits
WHERE element_type = 'OBJECT' AND origin IN (SELECT origin FROM resource_hits WHERE name = 'Central Warehouse')
