SELECT DISTINCT * FROM delivered_rows
