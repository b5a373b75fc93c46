WITH newest AS (
    SELECT * FROM product_state QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id)
)
SELECT creation_time::DATE AS date, coalesce(sum(sold.price), 0) AS listed_revenue,
       coalesce(sum(past.price), 0) AS historic_revenue,
       coalesce(sum(newest.price), 0) AS restated_revenue
FROM (SELECT * FROM unit SEMI JOIN paid USING (order_id) WHERE creation_time IS NOT NULL) AS sold
ASOF LEFT JOIN product_state AS past
    ON past.product_id = sold.product_id AND creation_time >= past.changed_at
LEFT JOIN newest ON newest.product_id = sold.product_id
GROUP BY 1
