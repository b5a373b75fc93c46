SELECT date_trunc('month', date)::DATE, sum(revenue)::DOUBLE, count(*)
FROM customer_sale GROUP BY 1, user_id ORDER BY ALL
