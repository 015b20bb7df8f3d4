SELECT a.annot_type AS type_a, a.identifier AS identifier_a,
       b.annot_type AS type_b, b.identifier AS identifier_b, count(*) AS approx_sentences
FROM sentence_concepts a JOIN sentence_concepts b USING (doc_id, sentence_start, sentence_end)
WHERE (a.annot_type, a.identifier) < (b.annot_type, b.identifier)
GROUP BY 1, 2, 3, 4
QUALIFY 5000 * count(*) >= sum(count(*)) OVER ()
