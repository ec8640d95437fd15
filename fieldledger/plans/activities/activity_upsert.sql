SELECT * FROM edited
