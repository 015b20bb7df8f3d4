SELECT * EXCLUDE (orig) FROM targets
