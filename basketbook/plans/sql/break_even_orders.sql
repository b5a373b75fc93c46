SELECT month_start, paid_orders, fixed_cost, contribution,
       ratio(contribution, paid_orders) AS contribution_per_order,
       if(contribution > 0, ratio(fixed_cost * paid_orders, contribution), NULL)
           AS break_even_orders,
       if(contribution > 0, ratio(100 * contribution - 100 * fixed_cost, contribution), NULL)
           AS margin_of_safety
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, sum(paid_orders)::BIGINT AS paid_orders,
           sum(fixed_cost) AS fixed_cost,
           sum(revenue - tax - assembly_cost - delivery_pay - bonus) AS contribution
    FROM profit_day JOIN cost_day USING (date)
    GROUP BY 1
)
