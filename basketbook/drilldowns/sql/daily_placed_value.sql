SELECT date, sum(revenue) AS placed_value
FROM order_header LEFT JOIN basket USING (order_id)
GROUP BY date
