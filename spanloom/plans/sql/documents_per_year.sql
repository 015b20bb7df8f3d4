SELECT row_number() OVER (ORDER BY pub_year NULLS FIRST) AS place, pub_year, count(*) AS n_documents
FROM sections LEFT JOIN decoded USING (other)
WHERE annot_type = 'document' GROUP BY pub_year
