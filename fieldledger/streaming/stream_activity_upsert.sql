SELECT * FROM newest_edit
