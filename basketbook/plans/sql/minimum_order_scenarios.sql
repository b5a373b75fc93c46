SELECT date_trunc('month', date)::DATE AS month_start, minimum, count(*) AS paid_orders,
       count(*) FILTER (revenue < minimum) AS refused_orders,
       sum(if(revenue < minimum, revenue, 0)) AS refused_revenue,
       sum(if(revenue < minimum, -margin, 0)) AS margin_change
FROM (SELECT *, unnest([200, 300, 400, 500, 600, 800]) AS minimum FROM sale_margin)
GROUP BY 1, 2
