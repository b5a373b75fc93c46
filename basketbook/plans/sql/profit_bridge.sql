WITH account AS (
    SELECT date_trunc('month', date)::DATE AS month_start, sum(paid_orders) AS orders,
           sum(revenue) AS revenue, sum(tax) AS tax, sum(assembly_cost) AS assembly,
           sum(delivery_pay + bonus) AS couriers, sum(fixed_cost) AS fixed,
           sum(gross_profit) AS gross_profit
    FROM profit_day JOIN cost_day USING (date)
    GROUP BY 1
    HAVING orders > 0
),
effect AS (
    SELECT now.month_start, now.gross_profit, now.gross_profit - past.gross_profit AS profit_change,
           now.revenue - ratio(past.revenue * now.orders, past.orders) AS basket_effect,
           ratio(past.tax * now.orders, past.orders) - now.tax AS tax_effect,
           ratio(past.assembly * now.orders, past.orders) - now.assembly AS assembly_effect,
           ratio(past.couriers * now.orders, past.orders) - now.couriers AS courier_effect,
           past.fixed - now.fixed AS fixed_cost_effect
    FROM account AS now ASOF JOIN account AS past ON now.month_start > past.month_start
)
SELECT month_start, gross_profit, profit_change,
       profit_change - basket_effect - tax_effect - assembly_effect - courier_effect
           - fixed_cost_effect AS volume_effect,
       basket_effect, tax_effect, assembly_effect, courier_effect, fixed_cost_effect
FROM effect
