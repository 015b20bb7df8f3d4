SELECT right(scenario, 3) AS anchor_id, * EXCLUDE (scenario)
FROM rankings WHERE starts_with(scenario, 'genes_with_')
