SELECT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, other
FROM cell_lines_by_side WHERE is_after
