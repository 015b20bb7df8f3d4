WITH articles AS (
    SELECT * FROM sections d
    WHERE annot_type = 'document' AND EXISTS (FROM target_titles t WHERE t.doc_id = d.doc_id
          AND d.start_offset <= t.start_offset AND t.end_offset <= d.end_offset)
), abstracts AS (
    SELECT * FROM sections a
    WHERE annot_type = 'abstract' AND EXISTS (FROM articles d WHERE a.doc_id = d.doc_id
          AND d.start_offset <= a.start_offset AND a.end_offset <= d.end_offset)
), chosen AS (
    SELECT * FROM sentences s
    WHERE EXISTS (FROM abstracts a WHERE s.doc_id = a.doc_id
          AND a.start_offset <= s.start_offset AND s.end_offset <= a.end_offset)
      AND EXISTS (FROM mentions m WHERE m.annot_type = 'disease' AND m.doc_id = s.doc_id
          AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset)
)
SELECT * EXCLUDE (orig, identifier) FROM mentions m
WHERE annot_type = 'chemical' AND EXISTS (FROM chosen s WHERE m.doc_id = s.doc_id
          AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset)
