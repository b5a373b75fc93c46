SELECT weekday, weekday_number, ratio(takings, users) AS arpu, ratio(takings, payers) AS arppu,
       ratio(takings, orders) AS aov
FROM (
    SELECT rpad(dayname(date), 9, ' ') AS weekday, isodow(date) AS weekday_number,
           sum(paid_revenue) AS takings, count(DISTINCT user_id) AS users,
           count(DISTINCT payer_id) AS payers, count(*) FILTER (is_paid) AS orders
    FROM ledger
    WHERE date BETWEEN DATE '2022-08-26' AND DATE '2022-09-08'
    GROUP BY ALL
)
