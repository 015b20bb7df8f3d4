SELECT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, prop_name, prop_value
FROM annotations LEFT JOIN properties USING (other)
