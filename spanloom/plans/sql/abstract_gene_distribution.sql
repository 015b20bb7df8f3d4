SELECT place, identifier, labels, n_mentions, n_total
FROM rankings WHERE scenario = 'abstract_genes'
