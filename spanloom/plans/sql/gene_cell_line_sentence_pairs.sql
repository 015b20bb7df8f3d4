SELECT doc_id, sentence_start, sentence_end,
       g.start_offset AS gene_start, g.end_offset AS gene_end,
       g.annot_id AS gene_annot_id, g.identifier AS gene_identifier,
       c.start_offset AS cell_start, c.end_offset AS cell_end,
       c.annot_id AS cell_annot_id, c.identifier AS cell_identifier
FROM sentence_mentions g JOIN sentence_mentions c USING (doc_id, sentence_start, sentence_end)
WHERE g.annot_type = 'gene' AND c.annot_type = 'cellline'
