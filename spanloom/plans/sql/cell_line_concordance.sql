SELECT doc_id, annot_type, start_offset, end_offset, annot_id, left_text, match_text, right_text
FROM selections JOIN contexts USING (doc_id, annot_type, start_offset, end_offset, annot_id)
WHERE scenario = 'near_cell_lines'
ORDER BY doc_id, start_offset, end_offset, annot_id LIMIT 5
