SELECT folder, doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, other
FROM caret_lines JOIN doc_keys USING (doc_id) WHERE stage = 'build' AND is_valid
