SELECT * FROM annotations WHERE annot_type = 'gene'
