WITH filled AS (
    SELECT DISTINCT doc_id, annot_type, start_offset, end_offset, annot_id
    FROM annotations WHERE annot_set = 'pubtator' AND start_offset < end_offset
), collisions AS (
    SELECT m.*,
           o.start_offset <= m.start_offset AND m.end_offset <= o.end_offset AS is_around,
           m.start_offset <= o.start_offset AND o.end_offset <= m.end_offset AS is_within
    FROM filled m JOIN filled o
      ON o.doc_id = m.doc_id AND o.start_offset < m.end_offset AND m.start_offset < o.end_offset
    WHERE m <> o
)
SELECT doc_id, annot_type, start_offset, end_offset, annot_id,
       count(*) FILTER (is_around AND is_within) AS n_equal,
       count(*) FILTER (is_around AND NOT is_within) AS n_outer,
       count(*) FILTER (is_within AND NOT is_around) AS n_inner,
       count(*) FILTER (NOT is_around AND NOT is_within) AS n_crossing
FROM collisions GROUP BY ALL
