SELECT annot_type, identifier, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_documents,
       count(DISTINCT doc_id) FILTER (in_title) AS n_title_documents,
       count(DISTINCT orig) AS n_labels, first(orig ORDER BY uses DESC, orig) AS top_label
FROM (SELECT *, count(orig) OVER (PARTITION BY annot_type, identifier, orig) AS uses
      FROM (SELECT DISTINCT * FROM placed WHERE identifier NOT IN ('', '-')))
GROUP BY annot_type, identifier
