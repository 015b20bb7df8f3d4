SELECT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id,
       orig, identifier, pub_year, coalesce(n, 0) AS n_properties
FROM annotations LEFT JOIN (
    SELECT other, count(*) AS n,
           max(prop_value) FILTER (prop_name = 'orig') AS orig,
           max(stored) FILTER (prop_name = 'identifier') AS identifier,
           max(stored) FILTER (prop_name = 'year') AS pub_year
    FROM properties WHERE prop_name IN ('orig', 'identifier', 'year') GROUP BY other
) USING (other)
