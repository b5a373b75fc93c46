SELECT * EXCLUDE (whole, ahead), ratio(100 * revenue, whole) AS share_in_revenue,
       CASE WHEN 100 * ahead < 80 * whole THEN 'A' WHEN 100 * ahead < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(revenue) OVER () AS whole, whole - sum(revenue) OVER (ORDER BY revenue) AS ahead
    FROM product_sale
)
