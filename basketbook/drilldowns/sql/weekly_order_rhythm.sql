SELECT isodow(date) AS weekday_number, hour_of_day, count(*) AS orders
FROM order_header
WHERE date IS NOT NULL
GROUP BY ALL
