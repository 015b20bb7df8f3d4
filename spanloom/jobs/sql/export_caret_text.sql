SELECT folder, doc_id,
       row_number() OVER (PARTITION BY folder, doc_id
                          ORDER BY annot_id, start_offset, end_offset, caret_line) AS line_no,
       caret_line
FROM (SELECT DISTINCT *, CASE annot_set WHEN 'section' THEN 'om' ELSE annot_set END AS folder,
             concat_ws('^', annot_id, annot_set, annot_type, start_offset, end_offset, other) AS caret_line
      FROM annotations)
