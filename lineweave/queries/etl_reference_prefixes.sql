WITH firsts AS (
    SELECT name, external_id FROM resource_hits QUALIFY row_number() OVER (PARTITION BY name ORDER BY hit_id) = 1
)
SELECT DISTINCT wanted AS etl_resource,
       if(external_id IS NULL, 'xxx_' || wanted || '_xxx', split_part(external_id, '://', 1)) AS prefix,
       external_id IS NULL AS is_placeholder
FROM (SELECT coalesce(etl_resource, '') AS wanted FROM lineage_rules) LEFT JOIN firsts ON name = wanted
