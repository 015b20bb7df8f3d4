SELECT DISTINCT doc_id, annot_type, start_offset, end_offset, annot_id, orig, identifier,
       CASE WHEN in_title THEN 'title' WHEN in_abstract THEN 'abstract' END AS section_type,
       sentence_id, pub_year
FROM placed LEFT JOIN document_years USING (doc_id)
