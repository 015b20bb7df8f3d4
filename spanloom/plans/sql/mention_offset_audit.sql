SELECT doc_id, annot_type, start_offset, end_offset, annot_id,
       CASE WHEN n_chars IS NULL THEN 'no_string'
            WHEN end_offset > n_chars THEN 'out_of_range'
            WHEN orig IS NULL THEN 'no_orig'
            WHEN orig <> match_text THEN 'mismatch' END AS reason,
       orig, CASE WHEN end_offset <= n_chars THEN match_text END AS covered
FROM contexts WHERE reason IS NOT NULL
