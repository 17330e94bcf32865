WITH RECURSIVE edges AS (
    SELECT DISTINCT association, src_id, tgt_id
    FROM catalog_links
    WHERE association IN ('core.DataSetDataFlow', 'core.DirectionalDataFlow')
), reach AS (
    FROM edges
    UNION
    SELECT r.association, r.src_id, e.tgt_id
    FROM reach r JOIN edges e ON e.association = r.association AND e.src_id = r.tgt_id
)
SELECT there.association, there.src_id AS asset_id, min(there.tgt_id) AS cycle_id, count(*) AS cycle_size
FROM reach there
JOIN reach back ON back.association = there.association AND back.src_id = there.tgt_id AND back.tgt_id = there.src_id
GROUP BY ALL
