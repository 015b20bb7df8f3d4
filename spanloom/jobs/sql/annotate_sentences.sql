SELECT * EXCLUDE (source) FROM plain_sentences
WHERE source = 'strings' AND doc_id IN (SELECT doc_id FROM doc_keys WHERE stage = 'sentences')
