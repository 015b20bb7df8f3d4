WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY annot_type, identifier) AS n FROM sentence_concepts
)
SELECT g.identifier AS gene_id, d.identifier AS disease_id,
       count(*) AS n_sentences, count(DISTINCT doc_id) AS n_documents,
       count(*) * (SELECT count(DISTINCT (doc_id, start_offset, end_offset)) FROM sentences)
                / (min(g.n) * min(d.n)) AS lift,
       min(pub_year) AS first_year
FROM counted g JOIN counted d USING (doc_id, sentence_start, sentence_end)
LEFT JOIN document_years USING (doc_id)
WHERE g.annot_type = 'gene' AND d.annot_type = 'disease'
GROUP BY g.identifier, d.identifier
