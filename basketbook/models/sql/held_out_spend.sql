SELECT user_id, sum(if(date BETWEEN '2022-10-04' AND '2022-10-31', revenue, 0))
FROM customer_sale GROUP BY user_id HAVING min(date) < '2022-10-04'
