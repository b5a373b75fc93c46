SELECT creation_time::DATE AS date, sum(price) AS revenue FROM paid_unit GROUP BY 1
