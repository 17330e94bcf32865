SELECT row_number() OVER (ORDER BY scanned_time DESC NULLS LAST, hit_id)::int AS recency_rank,
       hit_id, name, external_id AS reference_id, origin, scanned_time
FROM resource_hits
QUALIFY recency_rank <= 10000
