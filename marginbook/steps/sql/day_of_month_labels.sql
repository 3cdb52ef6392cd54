SELECT sale_date, day_label FROM daily_income
