SELECT date, bonus FROM delivery_day WHERE bonus_couriers > 0
