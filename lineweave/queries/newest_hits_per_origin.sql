SELECT origin,
       row_number() OVER (PARTITION BY origin ORDER BY scanned_time DESC NULLS LAST, hit_id)::int AS recency_rank,
       hit_id, external_id, scanned_time
FROM (SELECT DISTINCT * FROM asset_hits WHERE element_type = 'OBJECT' AND origin IS NOT NULL)
QUALIFY recency_rank <= 10000
