SELECT m.doc_id, m.start_offset, m.end_offset, m.annot_id,
       g.identifier AS gene_id, g.start_offset AS gene_start, g.end_offset AS gene_end,
       CASE WHEN g.identifier IS NOT NULL
            THEN greatest(g.start_offset - m.end_offset, m.start_offset - g.end_offset, 0) END AS gap
FROM mentions m LEFT JOIN linked g ON g.doc_id = m.doc_id AND g.annot_type = 'gene'
WHERE m.annot_type = 'mutation'
QUALIFY row_number() OVER (PARTITION BY m.doc_id, m.start_offset, m.end_offset, m.annot_id
                           ORDER BY gap, gene_start, gene_end, gene_id) = 1
