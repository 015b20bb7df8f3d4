WITH texts AS (
    SELECT doc_id::VARCHAR AS doc_id, length(text) AS n_chars,
           length(split_part(text, chr(10), 1)) AS title_end
    FROM documents WHERE text IS NOT NULL
)
SELECT * EXCLUDE (source) FROM plain_sentences WHERE source = 'documents'
UNION ALL
SELECT doc_id, 'section', 'document', 0, n_chars, 1, 'year=&origAnnotID=1' FROM texts
UNION ALL
SELECT doc_id, 'section', 'title', 0, title_end, 2, 'parentId=1&origAnnotID=2' FROM texts
UNION ALL
SELECT doc_id, 'section', 'abstract', title_end + 1, n_chars, 3, 'parentId=1&origAnnotID=3' FROM texts
WHERE title_end < n_chars
