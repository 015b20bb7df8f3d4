WITH listed AS (
    SELECT DISTINCT doc_id, unnest(['om', 'pubtator', 'scnlp']) AS folder FROM doc_keys WHERE stage = 'build'
), checked AS (
    SELECT doc_id, folder, 0 AS line_no, NULL AS caret_line,
           CASE WHEN caret_text IS NULL THEN 'missing_file'
                WHEN caret_text = '' THEN 'empty_file'
                WHEN starts_with(caret_text, '***') THEN 'aborted' END AS reason
    FROM listed LEFT JOIN caret_files USING (doc_id, folder)
    UNION ALL
    SELECT doc_id, folder, line_no, caret_line,
           CASE WHEN n_fields < 5 THEN 'too_few_fields'
                WHEN NOT is_valid THEN 'bad_number'
                WHEN n_fields > 6 THEN 'extra_fields' END
    FROM listed JOIN caret_lines USING (doc_id, folder)
)
SELECT *, reason IN ('missing_file', 'too_few_fields', 'bad_number') AS fatal
FROM checked WHERE reason IS NOT NULL
