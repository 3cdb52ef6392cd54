SELECT * EXCLUDE (age) FROM exported_lines WHERE age = 1
