SELECT * EXCLUDE (orig, identifier) FROM mentions m
WHERE EXISTS (FROM mentions o WHERE m.doc_id = o.doc_id
          AND o.start_offset <= m.start_offset AND m.end_offset <= o.end_offset
          AND (o.annot_type, o.start_offset, o.end_offset, o.annot_id)
           <> (m.annot_type, m.start_offset, m.end_offset, m.annot_id))
