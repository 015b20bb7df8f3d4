WITH
-- The lines of the caret files that are not skipped.
caret_fields AS (
    SELECT doc_id, folder, line_no, caret_line, string_split(rtrim(caret_line, '^'), '^') AS f
    FROM (SELECT doc_id, folder, unnest(lines) AS caret_line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, string_split(rtrim(caret_text, chr(10)), chr(10)) AS lines FROM caret_files
                WHERE rtrim(caret_text, chr(10)) <> '' AND NOT starts_with(caret_text, '***')))
),
caret_lines AS (
    SELECT folder, doc_id, f[2] AS annot_set, f[3] AS annot_type,
           try_cast(regexp_extract(f[4], '^[+-]?[0-9]+$') AS BIGINT) AS start_offset,
           try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS BIGINT) AS end_offset,
           try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS annot_id,
           CASE WHEN len(f) = 6 THEN f[6] END AS other,
           line_no, caret_line, len(f) AS n_fields,
           start_offset IS NOT NULL AND end_offset IS NOT NULL AND annot_id IS NOT NULL AS is_valid
    FROM caret_fields
),

-- The decoded properties of each distinct value of "other".
property_pieces AS (
    SELECT other, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT DISTINCT other, string_split(other, '&') AS pieces
          FROM (SELECT other FROM annotations UNION ALL SELECT other FROM caret_lines))
),
properties AS MATERIALIZED (
    SELECT other, prop_name, stored,
           CASE WHEN regexp_full_match(stored, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
                THEN url_decode(replace(stored, '+', ' ')) END AS prop_value
    FROM (SELECT other, split_part(piece, '=', 1) AS prop_name,
                 CASE WHEN contains(piece, '=') THEN substr(piece, instr(piece, '=') + 1) END AS stored
          FROM property_pieces
          WHERE piece <> ''
          QUALIFY piece_no = max(piece_no) OVER (PARTITION BY other, prop_name))
),
decoded AS MATERIALIZED (
    SELECT other,
           max(prop_value) FILTER (prop_name = 'orig') AS orig,
           max(prop_value) FILTER (prop_name = 'identifier') AS identifier,
           max(prop_value) FILTER (prop_name = 'year') AS pub_year
    FROM properties GROUP BY other
),

-- The store, set by set.
sections AS (SELECT * FROM annotations WHERE annot_set = 'section'),
sentences AS (SELECT * FROM annotations WHERE annot_set = 'scnlp' AND annot_type = 'sentence'),
mentions AS (
    SELECT a.*, orig, identifier
    FROM annotations a LEFT JOIN decoded USING (other) WHERE annot_set = 'pubtator'
),
linked AS (SELECT DISTINCT * FROM mentions WHERE identifier NOT IN ('', '-')),
targets AS (SELECT * FROM mentions WHERE identifier IN ('672', '675')),
document_years AS (
    SELECT doc_id, min(pub_year) AS pub_year
    FROM sections JOIN decoded USING (other)
    WHERE annot_type = 'document' AND regexp_full_match(pub_year, '[0-9]{4}')
    GROUP BY doc_id
),

-- Mentions by where they stand.
placed AS (
    SELECT m.*,
           EXISTS (FROM sections s WHERE s.annot_type = 'title' AND s.doc_id = m.doc_id
                   AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset) AS in_title,
           EXISTS (FROM sections s WHERE s.annot_type = 'abstract' AND s.doc_id = m.doc_id
                   AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset) AS in_abstract,
           (SELECT min(s.annot_id) FROM sentences s WHERE s.doc_id = m.doc_id
                   AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset) AS sentence_id
    FROM mentions m
),
sentence_mentions AS (
    SELECT DISTINCT s.start_offset AS sentence_start, s.end_offset AS sentence_end, m.*
    FROM sentences s JOIN mentions m
      ON s.doc_id = m.doc_id AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset
),
sentence_concepts AS (
    SELECT DISTINCT doc_id, sentence_start, sentence_end, annot_type, identifier
    FROM sentence_mentions WHERE identifier NOT IN ('', '-')
),
gene_edges AS (
    SELECT a.identifier AS gene_id, b.identifier AS partner_id,
           count(*) AS n_sentences, count(DISTINCT doc_id) AS n_documents
    FROM sentence_concepts a JOIN sentence_concepts b USING (doc_id, sentence_start, sentence_end)
    WHERE a.annot_type = 'gene' AND b.annot_type = 'gene' AND a.identifier <> b.identifier
    GROUP BY ALL
),
target_titles AS (
    SELECT * FROM sections s
    WHERE annot_type = 'title' AND EXISTS (FROM targets t WHERE t.doc_id = s.doc_id
          AND s.start_offset <= t.start_offset AND t.end_offset <= s.end_offset)
),
cell_lines_by_side AS (
    SELECT m.*,
           EXISTS (FROM targets t WHERE t.doc_id = m.doc_id
                   AND t.start_offset - m.end_offset BETWEEN 0 AND 30
                   AND (t.annot_type, t.start_offset, t.end_offset, t.annot_id)
                    <> (m.annot_type, m.start_offset, m.end_offset, m.annot_id)) AS is_before,
           EXISTS (FROM targets t WHERE t.doc_id = m.doc_id
                   AND m.start_offset - t.end_offset BETWEEN 0 AND 30
                   AND (t.annot_type, t.start_offset, t.end_offset, t.annot_id)
                    <> (m.annot_type, m.start_offset, m.end_offset, m.annot_id)) AS is_after
    FROM mentions m WHERE annot_type = 'cellline'
),

-- The mentions that each ranking selects, and the rankings.
selections AS (
    SELECT 'title_diseases' AS scenario, m.* FROM mentions m
    WHERE annot_type = 'disease' AND EXISTS (FROM target_titles s WHERE s.doc_id = m.doc_id
          AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset)
    UNION ALL BY NAME
    SELECT DISTINCT 'near_cell_lines' AS scenario, * FROM cell_lines_by_side
    WHERE is_before OR is_after
    UNION ALL BY NAME
    SELECT 'title_genes' AS scenario, * FROM placed WHERE annot_type = 'gene' AND in_title
    UNION ALL BY NAME
    SELECT 'abstract_genes' AS scenario, * FROM placed WHERE annot_type = 'gene' AND in_abstract
    UNION ALL BY NAME
    SELECT scenario, m.*
    FROM mentions m
    JOIN (VALUES ('genes_with_672', 'gene', ['672']), ('genes_with_675', 'gene', ['675']),
                 ('sentence_cell_lines', 'cellline', ['672', '675'])) v(scenario, annot_type, anchors)
         USING (annot_type)
    WHERE EXISTS (FROM sentence_concepts s WHERE s.doc_id = m.doc_id
          AND list_contains(anchors, s.identifier)
          AND sentence_start <= m.start_offset AND m.end_offset <= sentence_end)
),
rankings AS (
    SELECT scenario,
           row_number() OVER (PARTITION BY scenario ORDER BY count(identifier) DESC, identifier) AS place,
           identifier,
           coalesce(string_agg(DISTINCT orig, '|' ORDER BY orig), '') AS labels,
           count(identifier) AS n_mentions,
           (sum(count(*)) OVER (PARTITION BY scenario))::BIGINT AS n_total
    FROM selections GROUP BY scenario, identifier
),

-- Each distinct mention with 60 characters on either side.
contexts AS (
    SELECT m.*, length(text) AS n_chars,
           text[least(greatest(start_offset - 60, 0), 2e9::BIGINT) + 1:least(start_offset, 2e9::BIGINT)] AS left_text,
           text[least(start_offset, 2e9::BIGINT) + 1:least(end_offset, 2e9::BIGINT)] AS match_text,
           substr(text, least(end_offset, 2e9::BIGINT) + 1, 60) AS right_text
    FROM (SELECT DISTINCT * FROM mentions) m LEFT JOIN doc_strings USING (doc_id)
),

-- Sentences by the plain rule, of the document strings and of the plain documents.
sentence_pieces AS NOT MATERIALIZED (
    SELECT source, doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS annot_id
    FROM (SELECT source, doc_id, regexp_extract_all(text, '(?s).*?(?:[.!?][ \t\r\n]|$)') AS pieces
          FROM (SELECT 'strings' AS source, doc_id, text FROM doc_strings
                UNION ALL SELECT 'documents', doc_id::VARCHAR, text FROM documents))
),
plain_sentences AS (
    SELECT source, doc_id, 'scnlp' AS annot_set, 'sentence' AS annot_type,
           piece_end - length(ltrim(piece, E' \t\r\n')) AS start_offset,
           start_offset + length(trim(piece, E' \t\r\n')) AS end_offset,
           annot_id, 'origAnnotID=' || annot_id AS other
    FROM (SELECT *, (sum(length(piece)) OVER (PARTITION BY source, doc_id ORDER BY annot_id))::BIGINT
                    AS piece_end
          FROM sentence_pieces)
    WHERE trim(piece, E' \t\r\n') <> ''
)
