SELECT date_trunc('month', date)::DATE AS month_start, pay_rate, min_deliveries,
       sum(deliveries)::BIGINT AS deliveries, count(*) FILTER (qualifies) AS bonus_days,
       sum(cost) AS courier_cost, sum(cost - delivery_pay - bonus) AS cost_change
FROM (
    SELECT *, deliveries >= min_deliveries AS qualifies,
           pay_rate * deliveries + if(qualifies, if(month(date) = 8, 400.00, 500.00), 0) AS cost
    FROM (
        SELECT *, unnest([130, 150, 170]) AS pay_rate
        FROM (SELECT *, unnest(range(3, 9)) AS min_deliveries FROM courier_day)
    )
)
GROUP BY 1, 2, 3
