SELECT date, revenue, total_revenue, ratio(100 * revenue - 100 * before, before) AS revenue_change
FROM (
    SELECT creation_time::DATE AS date, sum(price) AS revenue,
           sum(sum(price)) OVER series AS total_revenue, lag(sum(price)) OVER series AS before
    FROM paid_unit
    GROUP BY creation_time::DATE
    WINDOW series AS (ORDER BY creation_time::DATE NULLS LAST)
)
