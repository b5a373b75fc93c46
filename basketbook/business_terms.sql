WITH
-- The terms that the jobs' SQL statements share.
paid AS (
    SELECT order_id, user_id, time, time::DATE AS date
    FROM user_actions
    WHERE order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
uncancelled AS (
    SELECT * FROM user_actions ANTI JOIN cancelled USING (order_id) WHERE order_id IS NOT NULL
),
visit AS (
    SELECT user_id, time::DATE AS date, date_trunc('week', time)::DATE AS week
    FROM user_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
),
first_seen AS (
    SELECT user_id, min(time)::DATE AS first_date FROM user_actions GROUP BY ALL
),
active_date AS (
    SELECT DISTINCT time::DATE AS date FROM user_actions WHERE time IS NOT NULL
),
new_user_day AS (
    SELECT first_date AS date, count(*) AS new_users FROM first_seen GROUP BY ALL
),
new_payer_day AS (
    SELECT date, count(user_id) AS new_paying_users
    FROM (SELECT user_id, min(time)::DATE AS date FROM uncancelled GROUP BY ALL)
    WHERE date IS NOT NULL
    GROUP BY ALL
),
first_action_day AS (
    SELECT opening.time::DATE AS date, count(paid.order_id) AS first_action_payers
    FROM (
        SELECT DISTINCT ON (user_id) * FROM user_actions ORDER BY user_id, time, order_id
    ) AS opening
    LEFT JOIN paid USING (order_id)
    GROUP BY 1
),
taxed_product AS (
    SELECT *, CASE vat_rate WHEN 10 THEN ratio(price, 11) ELSE ratio(price, 6) END AS tax
    FROM (
        SELECT products.*, if(reduced.name IS NULL, 20, 10) AS vat_rate
        FROM products LEFT JOIN reduced_vat_names AS reduced ON reduced.name = products.name
    )
),
unit AS (
    SELECT element.*, name, price, vat_rate, tax, vat_rate IS NOT NULL AS is_listed
    FROM (
        SELECT order_id, creation_time,
               generate_subscripts(product_ids, 1) AS unit_number,
               unnest(product_ids) AS product_id
        FROM grocery_orders
    ) AS element
    LEFT JOIN taxed_product USING (product_id)
),
paid_unit AS (
    SELECT * FROM unit JOIN paid USING (order_id) WHERE is_listed
),
basket AS (
    SELECT order_id, creation_time, sum(price) AS revenue, sum(tax) AS tax,
           count(*) FILTER (is_listed) AS known_units
    FROM unit
    GROUP BY ALL
),
sale AS (
    SELECT * FROM basket JOIN paid USING (order_id) WHERE revenue IS NOT NULL
),
customer_sale AS (
    SELECT *, date_trunc('week', date)::DATE AS week
    FROM sale
    WHERE user_id IS NOT NULL AND date IS NOT NULL
),
ledger AS (
    SELECT done.time::DATE AS date, done.user_id, order_id, action, revenue,
           paid.order_id IS NOT NULL AS is_paid,
           if(is_paid, revenue, NULL) AS paid_revenue,
           if(is_paid, done.user_id, NULL) AS payer_id
    FROM basket
    LEFT JOIN user_actions AS done USING (order_id)
    LEFT JOIN paid USING (order_id)
),
audience_day AS (
    SELECT date, sum(paid_revenue) AS revenue, count(DISTINCT user_id) AS active_users,
           count(DISTINCT payer_id) AS paying_users, count(*) FILTER (is_paid) AS paid_orders
    FROM ledger
    GROUP BY ALL
),
name_share AS (
    SELECT name, revenue, ratio(100 * revenue, whole) AS share
    FROM (
        SELECT name, sum(price) AS revenue, sum(sum(price)) OVER () AS whole
        FROM paid_unit
        GROUP BY name
    )
),
product_mix AS (
    SELECT if(share < 0.5, 'ДРУГОЕ', name) AS product_name,
           sum(revenue) AS revenue, sum(share) AS share_in_revenue
    FROM name_share
    GROUP BY 1
),
product_sale AS (
    SELECT product_id, products.name, count(order_id) AS units,
           count(DISTINCT order_id) AS paid_orders, coalesce(sum(paid_unit.price), 0) AS revenue
    FROM products LEFT JOIN paid_unit USING (product_id)
    GROUP BY ALL
),
set_member AS (
    SELECT DISTINCT order_id, product_id, price FROM paid_unit
),
product_pair AS (
    SELECT pair.*, a.paid_orders AS orders_a, b.paid_orders AS orders_b
    FROM (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
        FROM set_member AS a JOIN set_member AS b USING (order_id)
        WHERE a.product_id < b.product_id
        GROUP BY ALL
    ) AS pair
    JOIN product_sale AS a ON a.product_id = product_a
    JOIN product_sale AS b ON b.product_id = product_b
),
product_state AS (
    SELECT product_id, '-infinity'::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
           true AS is_present, name, price
    FROM products
    UNION ALL
    SELECT product_id, changed_at, change_id, change_type <> 'delete' AS is_present,
           if(is_present, name, NULL), if(is_present, price, NULL)
    FROM product_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY product_id, changed_at)
),
order_header AS (
    SELECT order_id, creation_time::DATE AS date, hour(creation_time) AS hour_of_day,
           coalesce(len(product_ids), 0) AS units
    FROM grocery_orders
),
first_delivery AS (
    SELECT order_id, min(time) AS delivered_at
    FROM courier_actions
    WHERE action = 'deliver_order'
    GROUP BY ALL
),
delivery AS (
    SELECT courier_id, order_id, time, time::DATE AS date
    FROM courier_actions SEMI JOIN paid USING (order_id)
    WHERE action = 'deliver_order' AND time IS NOT NULL
),
courier_day AS (
    SELECT courier_id, date, count(*) AS deliveries, count(*) * 150.00 AS delivery_pay,
           if(count(*) < 5, 0.00, if(month(date) = 8, 400.00, 500.00)) AS bonus
    FROM delivery
    GROUP BY courier_id, date
),
delivery_day AS (
    SELECT date, sum(deliveries)::BIGINT AS deliveries,
           count(*) FILTER (bonus > 0) AS bonus_couriers, sum(delivery_pay) AS delivery_pay,
           sum(bonus) AS bonus, sum(delivery_pay + bonus) AS courier_cost
    FROM courier_day
    GROUP BY date
),
sales_day AS (
    SELECT date, sum(revenue) AS revenue, sum(tax) AS tax, count(*) AS paid_orders,
           sum(sum(revenue)) OVER (ORDER BY date) AS total_revenue,
           sum(sum(tax)) OVER (ORDER BY date) AS total_tax
    FROM basket JOIN paid USING (order_id)
    WHERE known_units > 0 AND date IS NOT NULL
    GROUP BY date
),
cost_day AS (
    SELECT *, fixed_cost + assembly_cost + delivery_pay + bonus AS costs
    FROM (
        SELECT date, coalesce(paid_orders, 0) AS paid_orders, coalesce(deliveries, 0) AS deliveries,
               coalesce(bonus_couriers, 0) AS bonus_couriers,
               if(month(date) = 8, 120000.00, 150000.00) AS fixed_cost,
               if(month(date) = 8, 140.00, 115.00) * coalesce(paid_orders, 0) AS assembly_cost,
               coalesce(delivery_pay, 0) AS delivery_pay, coalesce(bonus, 0) AS bonus
        FROM sales_day FULL JOIN delivery_day USING (date)
    )
),
profit_day AS (
    SELECT date, coalesce(revenue, 0) AS revenue, costs, coalesce(tax, 0) AS tax,
           coalesce(revenue - tax, 0) - costs AS gross_profit
    FROM cost_day LEFT JOIN sales_day USING (date)
),
profit_statement AS (
    SELECT *, ratio(100 * gross_profit, revenue) AS gross_profit_ratio,
           ratio(100 * total_gross_profit, total_revenue) AS total_gross_profit_ratio
    FROM (
        SELECT date, revenue, costs, tax, revenue - tax - costs AS gross_profit,
               total_revenue, sum(costs) OVER so_far AS total_costs,
               total_tax, sum(revenue - tax - costs) OVER so_far AS total_gross_profit
        FROM cost_day JOIN sales_day USING (date)
        WHERE deliveries > 0
        WINDOW so_far AS (ORDER BY date)
    )
),
sale_margin AS (
    SELECT sale.*, if(month(date) = 8, 140.00, 115.00) AS assembly_cost,
           coalesce(trips, 0) * 150.00 AS delivery_pay, coalesce(shares, 0) AS bonus_share,
           revenue - tax - assembly_cost - delivery_pay - bonus_share AS margin
    FROM sale
    LEFT JOIN (
        SELECT order_id, count(*) AS trips, sum(ratio(bonus, deliveries)) AS shares
        FROM delivery
        JOIN courier_day ON courier_day.date = delivery.date
            AND courier_day.courier_id IS NOT DISTINCT FROM delivery.courier_id
        GROUP BY order_id
    ) USING (order_id)
    WHERE date IS NOT NULL
),
member_week AS (
    SELECT *, cohort_week + 7 * week_number AS week
    FROM (
        SELECT user_id, min(week) AS cohort_week,
               unnest(generate_series((max(max(week)) OVER () - min(week)) // 7))::INTEGER
                   AS week_number
        FROM visit
        GROUP BY user_id
    )
),
buyer_week AS (
    SELECT user_id, week, sum(revenue) AS spend
    FROM (
        SELECT user_id,
               unnest(generate_series(min(week), max(max(week)) OVER (), INTERVAL 7 DAYS))::DATE
                   AS week
        FROM customer_sale
        GROUP BY user_id
    )
    LEFT JOIN customer_sale USING (user_id, week)
    GROUP BY user_id, week
),
exported_order AS (
    SELECT line_id, try_cast(split_part(line, ',', 1) AS BIGINT) AS order_id,
           try_cast(split_part(line, ',', 2) AS TIMESTAMP) AS creation_time,
           try_cast(translate(regexp_extract(line, '[{].*[}]'), '{}', '[]') AS BIGINT[])
               AS product_ids
    FROM export_lines
    WHERE source_table = 'grocery_orders'
      AND regexp_full_match(
          line,
          replace('[0-9]{1,18},([0-9: -]{19})?,([{]@?[}]|"[{](@(,@)*)?[}]")?',
                  '@', '([0-9]{1,18}|NULL)')
      )
      AND coalesce(creation_time::VARCHAR, '') = split_part(line, ',', 2)
)
