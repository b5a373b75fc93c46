WITH sold AS (
    SELECT product_id, date + INTERVAL 12 HOURS AS noon,
           count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
    FROM (SELECT product_id, creation_time::DATE AS date FROM unit SEMI JOIN paid USING (order_id))
    WHERE product_id IS NOT NULL AND date IS NOT NULL
    GROUP BY product_id, date
),
priced AS MATERIALIZED (
    SELECT sold.product_id, share, price
    FROM sold
    ASOF JOIN product_state ON product_state.product_id = sold.product_id AND noon >= changed_at
)
SELECT product_id, count(*) AS sales_days, count(DISTINCT price) AS price_points,
       regr_slope(ln(share), ln(price)) AS elasticity,
       regr_intercept(ln(share), ln(price)) AS intercept
FROM priced
WHERE price > 0
GROUP BY product_id
HAVING sales_days >= 30 AND price_points >= 2
