SELECT * FROM mart
