SELECT *, ratio(100 * gross_profit, revenue) AS gross_profit_ratio,
       ratio(100 * total_gross_profit, total_revenue) AS total_gross_profit_ratio
FROM (
    SELECT *, sum(revenue) OVER so_far AS total_revenue, sum(costs) OVER so_far AS total_costs,
           sum(tax) OVER so_far AS total_tax, sum(gross_profit) OVER so_far AS total_gross_profit
    FROM profit_day
    WINDOW so_far AS (ORDER BY date)
)
