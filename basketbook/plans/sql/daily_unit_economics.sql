SELECT date, ratio(revenue, active_users) AS arpu, ratio(revenue, paying_users) AS arppu,
       ratio(revenue, paid_orders) AS aov
FROM audience_day
