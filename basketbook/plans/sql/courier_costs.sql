SELECT * FROM delivery_day
