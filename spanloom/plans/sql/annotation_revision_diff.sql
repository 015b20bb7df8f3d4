WITH revised AS (
    SELECT doc_id FROM caret_files
    WHERE folder = 'pubtator' AND caret_text <> '' AND NOT starts_with(caret_text, '***')
    INTERSECT SELECT doc_id FROM mentions
), in_files AS (
    SELECT doc_id, annot_type, start_offset, end_offset, coalesce(identifier, '') AS identifier
    FROM caret_lines JOIN revised USING (doc_id) LEFT JOIN decoded USING (other)
    WHERE folder = 'pubtator' AND is_valid
), in_store AS (
    SELECT doc_id, annot_type, start_offset, end_offset, coalesce(identifier, '') AS identifier
    FROM mentions JOIN revised USING (doc_id)
)
SELECT *, 'added' AS change_type FROM (FROM in_files EXCEPT FROM in_store)
UNION ALL
SELECT *, 'removed' FROM (FROM in_store EXCEPT FROM in_files)
