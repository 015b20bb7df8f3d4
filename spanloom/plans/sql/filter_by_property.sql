SELECT * EXCLUDE (orig, identifier) FROM mentions WHERE identifier = '672'
