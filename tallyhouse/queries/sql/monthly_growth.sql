SELECT * FROM growth_by_month
