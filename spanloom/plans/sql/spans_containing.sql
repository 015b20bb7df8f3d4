SELECT * FROM sentences s
WHERE EXISTS (FROM targets t WHERE t.doc_id = s.doc_id
          AND s.start_offset <= t.start_offset AND t.end_offset <= s.end_offset)
