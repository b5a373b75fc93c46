SELECT date, orders, total_orders, ratio(100 * orders - 100 * before, before) AS orders_change
FROM (
    SELECT date, count(*) AS orders, (sum(count(*)) OVER series)::BIGINT AS total_orders,
           lag(count(*)) OVER series AS before
    FROM paid
    GROUP BY date
    WINDOW series AS (ORDER BY date NULLS LAST)
)
