SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM (
    SELECT user_id, max(max(date)) OVER () - max(date) AS recency_days, count(*) AS paid_orders,
           sum(revenue) AS revenue
    FROM customer_sale
    GROUP BY user_id
)
