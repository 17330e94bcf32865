SELECT regexp_replace(pattern, '[^a-zA-Z0-9_ ]', '', 'g') AS keyword, count(DISTINCT rule_id) AS rule_count
FROM (SELECT rule_id, unnest([src_dataset, tgt_dataset]) AS pattern FROM lineage_rules)
WHERE NOT contains(pattern, '{') AND length(keyword) > 1
GROUP BY keyword
