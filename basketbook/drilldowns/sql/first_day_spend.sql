SELECT user_id, date, count(*) AS paid_orders, sum(revenue) AS revenue
FROM customer_sale JOIN first_seen USING (user_id)
WHERE date = first_date
GROUP BY user_id, date
