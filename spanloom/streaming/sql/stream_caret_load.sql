SELECT folder, doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, other
FROM caret_lines WHERE is_valid
