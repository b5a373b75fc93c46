SELECT date, delivery_pay FROM delivery_day
