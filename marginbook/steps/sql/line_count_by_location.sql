SELECT location, line_count FROM income_by_location
