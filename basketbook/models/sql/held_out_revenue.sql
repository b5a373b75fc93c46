SELECT date, sum(revenue) FROM sale
WHERE date BETWEEN '2022-10-18' AND '2022-10-31' GROUP BY date
