SELECT * FROM missing_costs_export
