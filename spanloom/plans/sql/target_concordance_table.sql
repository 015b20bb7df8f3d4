SELECT doc_id, annot_type, start_offset, end_offset, annot_id,
       identifier, left_text, match_text, right_text
FROM contexts WHERE identifier IN ('672', '675')
