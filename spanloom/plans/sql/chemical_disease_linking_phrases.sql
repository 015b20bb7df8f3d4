WITH pairs AS (
    SELECT DISTINCT doc_id, c.start_offset, c.end_offset AS gap_start, d.start_offset AS gap_end, d.end_offset
    FROM sentence_mentions c JOIN sentence_mentions d USING (doc_id, sentence_start, sentence_end)
    WHERE c.annot_type = 'chemical' AND d.annot_type = 'disease'
      AND d.start_offset - c.end_offset BETWEEN 1 AND 30
)
SELECT trim(text[gap_start + 1:gap_end], ' ') AS phrase,
       count(*) AS n_pairs, count(DISTINCT doc_id) AS n_documents
FROM pairs JOIN doc_strings USING (doc_id)
WHERE length(text) >= gap_end AND phrase <> '' GROUP BY phrase
