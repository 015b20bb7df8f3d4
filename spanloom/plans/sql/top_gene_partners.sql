SELECT gene_id, row_number() OVER (PARTITION BY gene_id ORDER BY n_sentences DESC, partner_id) AS place,
       partner_id, n_sentences, n_documents
FROM gene_edges QUALIFY place <= 5
