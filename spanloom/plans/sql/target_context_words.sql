WITH pieces AS (
    SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^A-Za-z0-9]*[A-Za-z0-9]+') AS pieces FROM doc_strings)
), words AS (
    SELECT doc_id, lower(regexp_extract(piece, '[A-Za-z0-9]+')) AS word,
           sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY piece_no) AS word_end
    FROM pieces
), nearby AS (
    SELECT DISTINCT w.* FROM words w JOIN targets t USING (doc_id)
    WHERE t.start_offset - word_end BETWEEN 0 AND 30
       OR word_end - length(word) - t.end_offset BETWEEN 0 AND 30
)
SELECT *
FROM (SELECT word, count(*) AS n_near, count(DISTINCT doc_id) AS n_documents FROM nearby GROUP BY word)
JOIN (SELECT word, count(*) AS n_corpus FROM words GROUP BY word) USING (word)
