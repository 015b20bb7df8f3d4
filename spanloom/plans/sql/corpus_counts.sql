SELECT count(*) FILTER (annot_set = 'section' AND annot_type = 'document') AS n_documents,
       count(*) FILTER (annot_set = 'section') AS n_section,
       count(*) FILTER (annot_set = 'pubtator') AS n_entity,
       count(*) FILTER (annot_set = 'scnlp') AS n_sentence,
       count(DISTINCT doc_id) AS n_doc_ids
FROM annotations
