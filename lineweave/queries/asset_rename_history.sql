WITH changes AS (
    SELECT external_id, name, scanned_time, hit_id
    FROM asset_hits
    WHERE element_type = 'OBJECT' AND external_id IS NOT NULL AND name IS NOT NULL AND scanned_time IS NOT NULL
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY external_id ORDER BY scanned_time, hit_id)
)
SELECT external_id, (row_number() OVER in_order)::int AS version, name,
       scanned_time AS valid_from, lead(scanned_time) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY external_id ORDER BY scanned_time, hit_id)
QUALIFY count(*) OVER (PARTITION BY external_id) > 1
