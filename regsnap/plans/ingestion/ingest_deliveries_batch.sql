SELECT * FROM appended_rows
