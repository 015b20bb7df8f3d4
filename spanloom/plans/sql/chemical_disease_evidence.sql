SELECT s.*, text[least(start_offset, 2e9::BIGINT) + 1:least(end_offset, 2e9::BIGINT)] AS text
FROM (SELECT doc_id, sentence_start AS start_offset, sentence_end AS end_offset,
             string_agg(identifier, '|' ORDER BY identifier) FILTER (annot_type = 'chemical') AS chemicals,
             string_agg(identifier, '|' ORDER BY identifier) FILTER (annot_type = 'disease') AS diseases
      FROM sentence_concepts GROUP BY ALL) s
LEFT JOIN doc_strings USING (doc_id)
WHERE chemicals IS NOT NULL AND diseases IS NOT NULL
