WITH meetings AS (
    SELECT q.*, c.doc_id, c.start_offset, c.end_offset, c.annot_id,
           a.start_offset AS anchor_start, a.end_offset AS anchor_end,
           (a.annot_type, a.start_offset, a.end_offset, a.annot_id)
            <> (c.annot_type, c.start_offset, c.end_offset, c.annot_id) AS differ
    FROM (SELECT *, unnest(anchor_ids) AS anchor_id FROM saved_searches) q
    JOIN mentions a ON a.identifier = q.anchor_id
    JOIN mentions c ON c.doc_id = a.doc_id AND c.annot_type = q.target_type
), matches AS (
    SELECT search_id, doc_id, start_offset, end_offset, annot_id FROM meetings
    WHERE differ AND (span_op IN ('before', 'near') AND anchor_start - end_offset BETWEEN 0 AND max_gap
                   OR span_op IN ('after', 'near') AND start_offset - anchor_end BETWEEN 0 AND max_gap)
    UNION
    SELECT search_id, c.doc_id, c.start_offset, c.end_offset, c.annot_id
    FROM (SELECT DISTINCT search_id, target_type, s.doc_id, s.start_offset, s.end_offset
          FROM (SELECT *, unnest(anchor_ids) AS anchor_id FROM saved_searches) q
          JOIN mentions a ON a.identifier = q.anchor_id AND span_op = 'within'
          JOIN annotations s ON s.annot_type = scope_type AND a.doc_id = s.doc_id
          AND s.start_offset <= a.start_offset AND a.end_offset <= s.end_offset) s
    JOIN mentions c ON c.annot_type = target_type AND c.doc_id = s.doc_id
          AND s.start_offset <= c.start_offset AND c.end_offset <= s.end_offset
)
SELECT search_id, doc_id, count(*) AS n_mentions, min(start_offset) AS first_offset
FROM matches GROUP BY ALL
