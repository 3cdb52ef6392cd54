SELECT rank_no AS position, location, income FROM income_by_location
