WITH named AS (
    SELECT split_part(coalesce(src_resource, ''), '/', 1) AS resource, true AS is_source FROM lineage_rules
    UNION ALL
    SELECT split_part(coalesce(tgt_resource, ''), '/', 1), false FROM lineage_rules
)
SELECT resource, count(*) FILTER (is_source) AS source_rules, count(*) FILTER (NOT is_source) AS target_rules,
       (SELECT count(DISTINCT origin) FROM resource_hits WHERE name = resource) AS origin_count
FROM named
GROUP BY resource
