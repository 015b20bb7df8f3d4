SELECT doc_id, s.annot_set, annot_type, start_offset, end_offset, annot_id,
       s.orig, s.identifier, match_text AS text
FROM selections s JOIN contexts USING (doc_id, annot_type, start_offset, end_offset, annot_id)
WHERE scenario = 'sentence_cell_lines'
