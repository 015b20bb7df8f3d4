WITH pieces AS (
    SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS annot_id
    FROM (SELECT doc_id, regexp_extract_all(text, '[ \t\r\n]*[^ \t\r\n]+') AS pieces FROM doc_strings)
)
SELECT doc_id, annot_id, end_offset - length(token) AS start_offset, end_offset, token
FROM (SELECT *, ltrim(piece, E' \t\r\n') AS token,
             (sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY annot_id))::BIGINT AS end_offset
      FROM pieces)
