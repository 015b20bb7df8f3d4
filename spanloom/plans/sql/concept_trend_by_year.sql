SELECT annot_type, identifier, pub_year, n_documents, n_documents / n_published AS doc_share,
       (sum(n_documents) OVER (PARTITION BY annot_type, identifier ORDER BY pub_year))::BIGINT AS n_to_date
FROM (SELECT annot_type, identifier, pub_year, count(DISTINCT doc_id) AS n_documents
      FROM linked JOIN document_years USING (doc_id) GROUP BY ALL)
JOIN (SELECT pub_year, count(*) AS n_published FROM document_years GROUP BY ALL) USING (pub_year)
