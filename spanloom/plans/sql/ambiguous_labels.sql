SELECT orig, annot_type, identifier, count(*) AS n_mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY orig) AS label_share
FROM linked WHERE orig <> '' GROUP BY orig, annot_type, identifier
QUALIFY count(*) OVER (PARTITION BY orig) > 1
