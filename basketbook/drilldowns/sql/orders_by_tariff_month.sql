SELECT month(date) AS month_number, if(month(date) = 8, 140.00, 115.00) AS rate, count(*) AS orders
FROM order_header
WHERE date IS NOT NULL
GROUP BY ALL
