WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) AS revenue_rank,
           sum(revenue) OVER (PARTITION BY week_start) AS whole
    FROM (
        SELECT date_trunc('week', date)::DATE AS week_start, name, sum(price) AS revenue
        FROM paid_unit
        WHERE date IS NOT NULL AND price IS NOT NULL
        GROUP BY 1, 2
    )
)
SELECT present.week_start, present.name AS product_name, present.revenue_rank, present.revenue,
       ratio(100 * present.revenue, present.whole) AS share_in_revenue,
       past.revenue_rank AS previous_rank
FROM ranked AS present
LEFT JOIN ranked AS past
    ON past.week_start = present.week_start - 7 AND past.name IS NOT DISTINCT FROM present.name
WHERE present.revenue_rank <= 10
