WITH {index_panel}
SELECT * FROM index_panel
