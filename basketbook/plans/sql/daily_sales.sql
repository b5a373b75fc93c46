SELECT * FROM sales_day
