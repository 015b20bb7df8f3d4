SELECT place, identifier, labels, n_mentions
FROM rankings WHERE scenario = 'near_cell_lines'
