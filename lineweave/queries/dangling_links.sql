WITH known AS (
    SELECT DISTINCT reference_id, if(kind = 'dataset', 'core.DataSetDataFlow', 'core.DirectionalDataFlow') AS label
    FROM ({catalog_assets})
)
SELECT DISTINCT resource_name, src_id, tgt_id, association,
       s.label IS NULL AS src_missing, t.label IS NULL AS tgt_missing
FROM catalog_links
LEFT JOIN known s ON s.reference_id = src_id AND s.label = association
LEFT JOIN known t ON t.reference_id = tgt_id AND t.label = association
WHERE association IN ('core.DataSetDataFlow', 'core.DirectionalDataFlow')
  AND src_id IS NOT NULL AND tgt_id IS NOT NULL AND (s.label IS NULL OR t.label IS NULL)
