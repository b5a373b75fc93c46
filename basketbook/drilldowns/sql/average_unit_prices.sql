SELECT order_id, ratio(revenue, known_units) AS unit_price FROM basket WHERE revenue IS NOT NULL
