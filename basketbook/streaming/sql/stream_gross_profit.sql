SELECT * FROM profit_day
