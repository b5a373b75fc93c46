SELECT date_trunc('week', date)::DATE, revenue FROM sale
WHERE date IS NOT NULL ORDER BY revenue
