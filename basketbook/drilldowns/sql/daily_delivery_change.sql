SELECT date, deliveries, lag(deliveries) OVER (ORDER BY date) AS previous_deliveries
FROM delivery_day
