WITH inputs AS (
    SELECT 'extract' AS stage, doc_id, true AS ready FROM xml_responses WHERE raw_xml IS NOT NULL
    UNION SELECT 'sentences', doc_id, true FROM doc_strings WHERE text IS NOT NULL
    UNION SELECT 'build', doc_id, true FROM caret_files GROUP BY doc_id HAVING count(DISTINCT folder) = 3
), compared AS (
    SELECT * FROM (SELECT *, true AS listed FROM doc_keys) FULL JOIN inputs USING (stage, doc_id)
)
SELECT stage, count(listed) AS n_lines, count(DISTINCT doc_id) FILTER (listed) AS n_keys,
       count(listed) FILTER (ready) AS n_ready, count(listed) FILTER (ready IS NULL) AS n_missing,
       count(ready) FILTER (listed IS NULL) AS n_unlisted
FROM (VALUES ('extract'), ('sentences'), ('build')) stages(stage) LEFT JOIN compared USING (stage)
GROUP BY stage
