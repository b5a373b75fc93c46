SELECT *, ratio(revenue, paid_orders) AS aov
FROM (
    SELECT creation_time::DATE AS date, count(*) AS paid_orders, sum(revenue) AS revenue
    FROM sale
    WHERE creation_time IS NOT NULL
    GROUP BY 1
)
