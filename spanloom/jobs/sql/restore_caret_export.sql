SELECT DISTINCT CASE annot_set WHEN 'section' THEN 'om' ELSE annot_set END AS folder,
       doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, nullif(other, '') AS other
FROM annotations
WHERE NOT regexp_matches(concat(doc_id, annot_set, annot_type, other), '[\r\n^]')
