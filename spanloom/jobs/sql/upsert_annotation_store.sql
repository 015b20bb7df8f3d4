WITH incoming AS (
    SELECT doc_id, CASE folder WHEN 'om' THEN 'section' ELSE folder END AS annot_set,
           annot_type, start_offset, end_offset, annot_id, other
    FROM caret_lines QUALIFY bool_and(is_valid) OVER (PARTITION BY doc_id, folder)
)
SELECT *, 'stored' AS origin FROM annotations ANTI JOIN incoming USING (doc_id, annot_set)
UNION ALL
SELECT *, 'file' FROM incoming
