"""Input layouts and readers for CSV files and CSV text delivered in a table."""
