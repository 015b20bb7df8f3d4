SELECT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, other
FROM placed WHERE annot_type = 'gene' AND in_title
