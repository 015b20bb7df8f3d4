WITH facts AS (
    SELECT doc_id, length(text) AS n_chars FROM doc_strings
    UNION ALL BY NAME
    SELECT doc_id, annot_set, copies FROM (SELECT *, count(*) AS copies FROM annotations GROUP BY ALL)
    UNION ALL BY NAME
    SELECT doc_id, NOT (in_title OR in_abstract) AS no_section, sentence_id IS NULL AS no_sentence
    FROM (SELECT DISTINCT * FROM placed)
)
SELECT doc_id, max(n_chars) AS n_chars, coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
       count(*) FILTER (annot_set = 'section') AS n_sections,
       count(*) FILTER (annot_set = 'pubtator') AS n_mentions,
       count(*) FILTER (annot_set = 'scnlp') AS n_sentences,
       count(*) FILTER (no_section) AS n_outside_sections,
       count(*) FILTER (no_sentence) AS n_outside_sentences
FROM facts GROUP BY doc_id
