SELECT * FROM rankings WHERE place <= 5
