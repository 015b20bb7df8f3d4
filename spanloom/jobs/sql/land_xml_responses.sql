SELECT doc_id, n_lines, coalesce(n_fetches, 0) AS n_fetches,
       CASE WHEN response_id IS NULL THEN 'F' ELSE 'S' END AS status,
       response_id, strlen(raw_xml) AS n_bytes
FROM (SELECT doc_id, count(*) AS n_lines FROM doc_keys WHERE stage = 'extract' GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_fetches FROM xml_responses GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT * FROM xml_responses WHERE raw_xml IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, response_id DESC) = 1)
     USING (doc_id)
