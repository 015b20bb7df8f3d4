SELECT annot_type, identifier, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_documents
FROM linked GROUP BY annot_type, identifier
