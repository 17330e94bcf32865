SELECT external_id, hit_id, name, location, origin, scanned_time,
       CASE WHEN bool_and(late) OVER same_id THEN 'inserted'
            WHEN bool_or(late) OVER same_id THEN 'updated' ELSE 'untouched' END AS merge_action
FROM (SELECT *, coalesce(scanned_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00', false) AS late FROM asset_hits)
WHERE element_type = 'OBJECT' AND external_id IS NOT NULL
WINDOW same_id AS (PARTITION BY external_id)
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY scanned_time DESC NULLS LAST, hit_id DESC) = 1
