SELECT date_trunc('month', date)::DATE AS month_start, vat_rate, count(*) AS units,
       sum(price) AS gross_revenue, sum(tax) AS tax, sum(price - tax) AS net_revenue
FROM paid_unit
WHERE date IS NOT NULL AND price IS NOT NULL
GROUP BY CUBE (month_start, vat_rate)
HAVING count(*) > 0
